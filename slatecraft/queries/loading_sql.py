"""DuckDB SQL for the results of `slatecraft.queries.loading`."""

from slatecraft.sources.schemas import SCHEMAS

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"


def _trim_to_null_sql(text: str) -> str:
    return f"nullif(trim({text}, {_WHITESPACE}), '')"


def _parse_integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def _parse_decimal_sql(text: str) -> str:
    pattern = r"-?[0-9]+(\.[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


INGEST_RAW_LOGS = """
SELECT 'interactions' AS source_table, * FROM interactions
UNION ALL BY NAME
SELECT 'impressions' AS source_table, * FROM impressions
"""

RAW_TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
           '{data_type}' AS data_type, count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count(*) FILTER ({"false" if "array" in data_type else f"{column} = -1"}) AS n_minus_one
    FROM {table}
    """
    for table in ("interactions", "impressions", "impressions_unlinked")
    for position, (column, data_type) in enumerate(SCHEMAS[table].items(), start=1)
)

DATASET_METADATA = """
SELECT 'users' AS key, count(DISTINCT user_id) AS value FROM interactions
UNION ALL SELECT 'items', count(DISTINCT item_id) FROM interactions
UNION ALL SELECT 'series', count(DISTINCT series_id) FROM interactions
UNION ALL SELECT 'recommendations', count(DISTINCT recommendation_id) FROM impressions
"""

_EVENT_FIELDS = {
    column: (_parse_decimal_sql if data_type == "double" else _parse_integer_sql)(
        f"raw.{column}"
    )
    for column, data_type in SCHEMAS["interactions"].items()
}
_SLATE_FIELDS = {
    **{
        column: _parse_integer_sql(f"raw.{column}")
        for column in list(SCHEMAS["impressions"])[:3]
    },
    "recommended_series_list": f"""
        CASE WHEN len(list_filter(words, lambda word: {_parse_integer_sql("word")} IS NULL)) = 0
             THEN list_transform(words, lambda word: {_parse_integer_sql("word")}) END
    """,
}
_SLATE_TOKENS = r"""
regexp_extract_all(
    regexp_replace(coalesce(recommended_series_list, ''), '[\[\]]', '', 'g'), '[^ \t\r\n]+'
) AS words
"""


def _parse_records_sql(
    source_sql: str, field_exprs: dict[str, str], n_required: int
) -> str:
    """Build SQL that parses each record and reports its first invalid field as `fault`."""
    validation_clauses = " ".join(
        f"WHEN {expr} IS NULL AND ({position < n_required} OR raw.{name} IS NOT NULL) THEN '{name}'"
        for position, (name, expr) in enumerate(field_exprs.items())
    )
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    return f"SELECT {select_list}, CASE {validation_clauses} END AS fault FROM ({source_sql}) raw"


_PARSED_EVENTS = _parse_records_sql(
    f"SELECT {_trim_to_null_sql('COLUMNS(*)')} FROM interactions_csv", _EVENT_FIELDS, 4
)
_PARSED_SLATES = _parse_records_sql(
    f"SELECT {_trim_to_null_sql('COLUMNS(*)')}, {_SLATE_TOKENS} FROM impressions_csv",
    _SLATE_FIELDS,
    1,
)

READ_INTERACTIONS_CSV = (
    f"SELECT * EXCLUDE (fault) FROM ({_PARSED_EVENTS}) WHERE fault IS NULL"
)

READ_IMPRESSIONS_CSV = (
    f"SELECT * EXCLUDE (fault) FROM ({_PARSED_SLATES}) WHERE fault IS NULL"
)

CSV_FAULT_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, fault, count(*) AS n
    FROM ({parsed_sql}) WHERE fault IS NOT NULL GROUP BY fault
    """
    for table, parsed_sql in (
        ("interactions_csv", _PARSED_EVENTS),
        ("impressions_csv", _PARSED_SLATES),
    )
)

READ_TRIPLE_LINES = f"""
WITH fields AS (
    SELECT line_id, list_transform(string_split(line, ','), lambda f: {_trim_to_null_sql("f")}) AS field
    FROM triple_lines
), parsed AS (
    SELECT line_id, {_parse_integer_sql("field[1]")} AS u, {_parse_integer_sql("field[2]")} AS i,
           {_parse_decimal_sql("field[3]")} AS t,
           u IS NOT NULL AND i IS NOT NULL AND t IS NOT NULL AND len(field) = 3 AS is_valid
    FROM fields
)
SELECT line_id, is_valid, if(is_valid, u, NULL) AS "user", if(is_valid, i, NULL) AS item,
       if(is_valid, t, NULL) AS target
FROM parsed
"""
