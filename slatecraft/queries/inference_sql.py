"""DuckDB SQL for the results of `slatecraft.queries.inference`."""

from slatecraft.queries.loading_sql import READ_TRIPLE_LINES
from slatecraft.queries.preparation_sql import preparation_ctes

MODEL = """
users AS (SELECT user_id, vec::DOUBLE[] AS user_vec FROM user_factors),
items AS (SELECT series_id, vec::DOUBLE[] AS item_vec FROM item_factors WHERE series_id <> -1),
layers AS (
    SELECT layer, list(list_append(weights, bias)::DOUBLE[] ORDER BY unit) AS units
    FROM mlp_weights GROUP BY layer
)
"""

HISTORY_USERS = """
history_entries AS (
    SELECT "user" AS user_id,
           coalesce(item_vec, (SELECT vec::DOUBLE[] FROM item_factors WHERE series_id = -1),
                    list_resize([]::DOUBLE[], 64, 0)) AS vec
    FROM (SELECT "user", unnest(user_history) AS item_idx FROM last_histories)
    LEFT JOIN item_mapper USING (item_idx) LEFT JOIN items ON series_id = item
),
history_users AS (
    SELECT user_id, list(mean ORDER BY place) AS user_vec
    FROM (
        SELECT user_id, place, sum(x) / 10 AS mean
        FROM (SELECT user_id, unnest(vec) AS x, unnest(range(64)) AS place FROM history_entries)
        GROUP BY user_id, place
    ) GROUP BY user_id
)
"""


def with_dot_product(pairs: str) -> str:
    """Build SQL that adds the dot product of `user_vec` and `item_vec` as `logit`."""
    return f"SELECT *, list_dot_product(user_vec, item_vec) AS logit FROM ({pairs})"


def with_network(pairs: str) -> str:
    """Build SQL that adds the stored MLP's output for `user_vec` and `item_vec` as `logit`."""
    activations_sql = f"SELECT *, user_vec || item_vec AS active FROM ({pairs})"
    for layer in (1, 2, 3):
        activations_sql = f"""
        SELECT * EXCLUDE (active, units), list_transform(
            units, lambda unit: greatest(list_dot_product(unit, active || [1]), 0)
        ) AS active
        FROM ({activations_sql}), (SELECT units FROM layers WHERE layer = {layer})
        """
    return f"""
    SELECT * EXCLUDE (active, units),
           CASE WHEN user_vec IS NOT NULL AND item_vec IS NOT NULL
                THEN list_dot_product(units[1], active || [1]) END AS logit
    FROM ({activations_sql}), (SELECT units FROM layers WHERE layer = 4)
    """


def top_ten_sql(scored_sql: str) -> str:
    """Build SQL that selects each user's top 10 rows by `logit`."""
    return f"""
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY logit DESC, series_id)::INT AS rank,
           series_id, 1 / (1 + exp(-logit)) AS score
    FROM ({scored_sql}) QUALIFY rank <= 10
    """


RECOMMEND_MF = (
    f"WITH {MODEL} {top_ten_sql(with_dot_product('SELECT * FROM users, items'))}"
)

RECOMMEND_MF_HISTORY = f"""
WITH {preparation_ctes()}, {MODEL}, {HISTORY_USERS}
{top_ten_sql(with_dot_product("SELECT * FROM history_users, items"))}
"""

_UNSEEN_PAIRS = """
SELECT user_id, series_id, list_dot_product(user_vec, item_vec) AS logit
FROM users LEFT JOIN (
    SELECT user_id, list(DISTINCT series_id) AS seen
    FROM interactions WHERE interaction_type = 0 GROUP BY user_id
) USING (user_id), items
WHERE seen IS NULL OR NOT list_contains(seen, series_id)
"""

RECOMMEND_UNSEEN = f"WITH {MODEL} {top_ten_sql(_UNSEEN_PAIRS)}"

RECOMMENDATIONS_WIDE = f"""
SELECT user_id,
       {", ".join(f"max(series_id) FILTER (rank = {rank}) AS item_top{rank}" for rank in range(1, 11))}
FROM user_factors LEFT JOIN ({RECOMMEND_MF}) USING (user_id) GROUP BY user_id
"""

RECOMMENDATION_COVERAGE = f"""
SELECT series_id, count(user_id) AS n_users, avg(rank) AS mean_rank
FROM item_factors LEFT JOIN ({RECOMMEND_MF}) USING (series_id)
WHERE series_id <> -1 GROUP BY series_id
"""

_EXAMPLE_PAIRS = f"""
SELECT * FROM ({READ_TRIPLE_LINES})
LEFT JOIN users ON user_id = "user" LEFT JOIN items ON series_id = item WHERE is_valid
"""

SCORE_TRIPLES = f"""
WITH {MODEL}
SELECT line_id, "user", item, target, 1 / (1 + exp(-logit)) AS prediction
FROM ({with_network(_EXAMPLE_PAIRS)})
"""

_REQUESTED_PAIRS = """
SELECT * FROM pairs LEFT JOIN users USING (user_id) LEFT JOIN items USING (series_id)
"""

ANSWER_SCORE_REQUESTS = rf"""
WITH {MODEL},
well_formed AS (
    SELECT DISTINCT request_id,
           list_transform(regexp_extract_all(body, '-?\d+'), lambda n: try_cast(n AS BIGINT)) AS ids
    FROM score_requests
    WHERE json_valid(body) AND regexp_full_match(
        regexp_replace(body, '[ \t\r\n]', '', 'g'), '\[\[-?\d+,-?\d+\](,\[-?\d+,-?\d+\])*\]'
    )
),
pairs AS (
    SELECT request_id, (place // 2)::INT AS position,
           max(id) FILTER (place % 2 = 0) AS user_id, max(id) FILTER (place % 2 = 1) AS series_id
    FROM (
        SELECT request_id, unnest(ids) AS id, unnest(range(len(ids))) AS place
        FROM well_formed WHERE list_count(ids) = len(ids)
    ) GROUP BY request_id, position
)
SELECT request_id, position, user_id, series_id, 1 / (1 + exp(-logit)) AS prediction
FROM ({with_network(_REQUESTED_PAIRS)})
"""

CO_VIEW_RECOMMENDER = """
WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY series_id) AS n_viewers
    FROM (SELECT DISTINCT user_id, series_id FROM interactions
          WHERE item_type = 0 AND interaction_type = 0)),
neighbours AS (
    SELECT a.series_id AS source, b.series_id,
           floor(1000000::DOUBLE * count(*) / sqrt(min(a.n_viewers)::DOUBLE * min(b.n_viewers)))
               AS similarity
    FROM viewed a JOIN viewed b ON a.user_id = b.user_id AND a.series_id <> b.series_id
    GROUP BY a.series_id, b.series_id
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY similarity DESC, b.series_id) <= 50),
candidates AS (
    SELECT user_id, n.series_id, sum(similarity)::BIGINT AS score, count(*) AS n_sources
    FROM viewed v JOIN neighbours n ON v.series_id = source
    GROUP BY user_id, n.series_id)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, series_id)::INT AS rank,
       series_id, score, n_sources
FROM candidates ANTI JOIN viewed USING (user_id, series_id)
QUALIFY rank <= 10
"""
