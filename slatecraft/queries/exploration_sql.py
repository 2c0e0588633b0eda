"""DuckDB SQL for the results of `slatecraft.queries.exploration`."""

from slatecraft.queries.preparation_sql import FILTERED_VIEWS

KIND = """
CASE interaction_type WHEN 0 THEN 'views' WHEN 1 THEN 'details' WHEN 2 THEN 'ratings'
                      WHEN 3 THEN 'purchases' END
"""

_SCOPES = ("total", "views", "details", "ratings", "purchases")

_MOVIES = f"""
movies AS (
    SELECT *, epoch_ms(utc_ts_milliseconds)::DATE AS date, {KIND} AS kind
    FROM interactions WHERE item_type = 0
),
entities AS (
    SELECT 'user' AS entity, user_id AS id, date, kind FROM movies
    UNION ALL SELECT 'item', series_id, date, kind FROM movies
),
activity AS (
    SELECT entity, id, 'total' AS scope, count(*) AS n FROM entities GROUP BY entity, id
    UNION ALL
    SELECT entity, id, kind, count(*) FROM entities WHERE kind IS NOT NULL GROUP BY entity, id, kind
),
by_day AS (
    SELECT entity, id, date, count(entities.id) AS n
    FROM (SELECT DISTINCT entity, id FROM entities) CROSS JOIN (SELECT DISTINCT date FROM movies)
    LEFT JOIN entities USING (entity, id, date)
    GROUP BY entity, id, date
)
"""


def _is_present_sql(field: str) -> str:
    return f"({field} <> -1 AND NOT isnan({field}))"


def histogram_sql(values_sql: str, n_bins: int, *per: str) -> str:
    """Build SQL for an equal-width histogram of column `x`, grouped by the `per` columns."""
    group_keys = "".join(f"{key}, " for key in per)
    return f"""
    WITH ranged AS (
        SELECT *, if(min(x) OVER w = max(x) OVER w, 0.5, 0)::DOUBLE AS margin,
               min(x) OVER w - margin AS lo, max(x) OVER w + margin AS hi
        FROM ({values_sql}) WHERE x IS NOT NULL WINDOW w AS (PARTITION BY {group_keys} 1)
    )
    SELECT {group_keys} bin::INT AS bin, lo + bin * (hi - lo) / {n_bins} AS bin_start,
           lo + (bin + 1) * (hi - lo) / {n_bins} AS bin_end,
           count(*) FILTER (bin = least({n_bins - 1}, floor((x - lo) * {n_bins} / (hi - lo)))) AS n
    FROM ranged, range({n_bins}) bins(bin)
    GROUP BY {group_keys} bin, lo, hi
    """


DECODED_INTERACTIONS = f"""
WITH {_MOVIES}
SELECT epoch_ms(utc_ts_milliseconds) AS timestamp, date, user_id, item_id, series_id,
       episode_number, series_length, 'movies' AS item_type, recommendation_id,
       kind AS interaction_type, vision_factor, explicit_rating
FROM movies
"""

ITEM_TYPE_COUNTS = """
SELECT ['movies', 'movies and clips in series', 'TV movies or shows',
        'episodes of TV series'][item_type + 1] AS item_type, count(*) AS n
FROM interactions WHERE interactions.item_type BETWEEN 0 AND 3 GROUP BY 1
"""

DUPLICATE_PROFILE = f"""
WITH {_MOVIES}
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (interaction_type) FROM movies))
           AS n_distinct_rows,
       count(DISTINCT (user_id, series_id, kind)) AS n_user_item_type,
       count(DISTINCT (user_id, series_id, kind, date)) AS n_user_item_type_day
FROM movies
"""

FEEDBACK_CONSISTENCY = f"WITH {_MOVIES} " + " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, count(*) FILTER (kind = '{interaction_type}') AS n_events,
           count(*) FILTER ({_is_present_sql(field)}) AS n_values,
           count(*) FILTER (kind = '{interaction_type}' AND {_is_present_sql(field)}) AS n_both,
           n_events = n_values AS counts_agree
    FROM movies
    """
    for field, interaction_type in (
        ("vision_factor", "views"),
        ("explicit_rating", "ratings"),
    )
)

FEEDBACK_VALUE_COUNTS = f"WITH {_MOVIES} " + " UNION ALL ".join(f"""
    SELECT '{field}' AS field, {field} AS value, count(*) AS n,
           if({field} = -1, NULL, n / (SELECT count(*) FROM movies WHERE {_is_present_sql(field)}))
               AS share
    FROM movies WHERE NOT isnan({field}) GROUP BY {field}
    """ for field in ("vision_factor", "explicit_rating"))

VISION_FACTOR_HISTOGRAM = histogram_sql(
    f"WITH {_MOVIES} SELECT vision_factor AS x FROM movies WHERE {_is_present_sql('vision_factor')}",
    20,
)

INTERACTION_TYPE_PROFILE = f"""
WITH {_MOVIES}
SELECT kind AS interaction_type, count(*) AS n_rows,
       n_rows / (SELECT count(*) FROM movies) AS share,
       count(DISTINCT user_id) AS n_users, count(DISTINCT series_id) AS n_items,
       100 * n_users / (SELECT count(DISTINCT user_id) FROM movies) AS users_pct,
       100 * n_items / (SELECT count(DISTINCT series_id) FROM movies) AS items_pct,
       count(*) FILTER (recommendation_id <> -1) AS n_from_slate,
       count(*) FILTER ({_is_present_sql("vision_factor")}) AS n_with_vision,
       count(*) FILTER ({_is_present_sql("explicit_rating")}) AS n_with_rating
FROM movies WHERE kind IS NOT NULL GROUP BY kind
"""

DAILY_STATS = f"""
WITH {_MOVIES}
SELECT date, count(DISTINCT user_id) AS n_users, count(DISTINCT series_id) AS n_items,
       count(*) AS n_actions,
       {", ".join(f"nullif(count(*) FILTER (kind = '{scope}'), 0) AS n_{scope}" for scope in _SCOPES[1:])},
       count(DISTINCT user_id) FILTER (date = user_since) AS n_new_users,
       count(DISTINCT series_id) FILTER (date = item_since) AS n_new_items
FROM (
    SELECT *, min(date) OVER (PARTITION BY user_id) AS user_since,
           min(date) OVER (PARTITION BY series_id) AS item_since
    FROM movies
) GROUP BY date
"""

ACTIVITY_COUNTS = f"WITH {_MOVIES} SELECT * FROM activity"

ACTIVITY_HISTOGRAMS = histogram_sql(
    f"WITH {_MOVIES} SELECT entity, scope, n AS x FROM activity", 20, "entity", "scope"
)

_SIDE_BY_SIDE = ", ".join(
    f"max({field}) FILTER (scope = '{scope}') AS {scope}_{field}"
    for scope in _SCOPES
    for field in ("id", "n")
)

MOST_ACTIVE_SIDE_BY_SIDE = f"""
WITH {_MOVIES}
SELECT entity, rank, {_SIDE_BY_SIDE}
FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, scope ORDER BY n DESC, id)::INT AS rank
    FROM activity
) WHERE rank <= 10 GROUP BY entity, rank
"""

ACTIVITY_DAY_MATRIX = f"""
WITH {_MOVIES}
SELECT entity, id, sum(n)::BIGINT AS total, list(n ORDER BY date) AS daily_counts
FROM by_day GROUP BY entity, id
"""

ACTIVITY_EXTREMES_BY_DAY = f"WITH {_MOVIES} " + " UNION ALL ".join(f"""
    SELECT entity, '{side}' AS side, rank, date, id, n
    FROM by_day JOIN (
        SELECT entity, id, row_number() OVER (PARTITION BY entity ORDER BY {order_by}, id)::INT AS rank
        FROM activity WHERE scope = 'total' QUALIFY rank <= 10
    ) USING (entity, id)
    """ for side, order_by in (("most", "n DESC"), ("least", "n")))

SLATE_ROW_POSITIONS = """
SELECT row_position, count(*) AS n FROM impressions WHERE row_position IS NOT NULL GROUP BY 1
"""

SLATE_LENGTH_HISTOGRAM = histogram_sql(
    "SELECT recommendation_list_length AS x FROM impressions", 20
)

SLATE_LINK_AUDIT = """
WITH logged AS (
    SELECT recommendation_id, list(recommended_series_list) AS lists FROM impressions GROUP BY 1
)
SELECT epoch_ms(utc_ts_milliseconds)::DATE AS date,
       CASE WHEN lists IS NULL THEN 'no_slate'
            WHEN len(lists) > 1 THEN 'repeated_slate'
            WHEN coalesce(list_count(lists[1]), 0) = 0 THEN 'empty_slate'
            WHEN len(list_filter(lists[1], lambda s: s = series_id)) = 0 THEN 'not_shown'
            WHEN len(list_filter(lists[1], lambda s: s = series_id)) > 1 THEN 'shown_repeatedly'
            ELSE 'ok' END AS status,
       count(*) AS n_events, count(DISTINCT recommendation_id) AS n_slates
FROM interactions LEFT JOIN logged USING (recommendation_id)
WHERE recommendation_id <> -1 GROUP BY 1, 2
"""

CTR_BY_SLATE_PLACE = f"""
SELECT place::INT AS place, count(*) AS n_shown, count(*) FILTER (item = series_id) AS n_clicks,
       n_clicks / n_shown AS ctr
FROM ({FILTERED_VIEWS}) JOIN (
    SELECT recommendation_id, unnest(recommended_series_list) AS item,
           generate_subscripts(recommended_series_list, 1) AS place
    FROM impressions
) USING (recommendation_id)
WHERE item IS NOT NULL GROUP BY 1
"""

EXPOSURE_MATRIX = """
WITH showings AS (
    SELECT user_id, unnest(recommended_series_list) AS series_id, true AS linked
    FROM impressions
    JOIN (SELECT DISTINCT recommendation_id, user_id FROM interactions) USING (recommendation_id)
    UNION ALL
    SELECT user_id, unnest(recommended_series_list), false FROM impressions_unlinked
)
SELECT user_id, series_id, count(*) FILTER (linked) AS n_linked,
       count(*) FILTER (NOT linked) AS n_unlinked, count(*) AS n_total
FROM showings WHERE series_id IS NOT NULL GROUP BY user_id, series_id
"""
