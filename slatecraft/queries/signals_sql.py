"""DuckDB SQL for the results of `slatecraft.queries.signals`."""

from slatecraft.queries.exploration_sql import KIND, histogram_sql

SIGNAL_TABLE = f"""
WITH entries AS (
    SELECT utc_ts_milliseconds AS ms, user_id, series_id AS own, {KIND} AS kind,
           coalesce(recommendation_id, -1) AS slate,
           coalesce(nullif(vision_factor, 'NaN'), -1) AS vision,
           coalesce(nullif(explicit_rating, 'NaN'), -1) AS explicit_rating,
           unnest(if(len(recommended_series_list) > 0, recommended_series_list, [NULL])) AS entry
    FROM interactions LEFT JOIN impressions USING (recommendation_id)
    WHERE item_type = 0
), aged AS (
    SELECT *, coalesce(slate = -1 OR entry = own, false) AS chosen,
           (max(ms) OVER () - ms) // 86400000 AS days_ago
    FROM entries
)
SELECT epoch_ms(ms) AS timestamp, user_id, coalesce(entry, own) AS series_id,
       slate AS recommendation_id, if(chosen, kind, 'impressions') AS interaction_type,
       if(chosen, vision, -1) AS vision_factor, explicit_rating,
       if(NOT chosen OR (kind = 'ratings' AND explicit_rating < 3), 0, 1) AS signal,
       CASE WHEN explicit_rating <> -1 THEN 1 WHEN vision_factor <> -1 THEN vision_factor
            ELSE 0.5 END AS interaction_weight,
       days_ago,
       sqrt((max(days_ago) OVER () - days_ago) / nullif(max(days_ago) OVER (), 0)) AS time_weight,
       (interaction_weight + time_weight) / 2 AS final_signal_weight
FROM aged
"""

_SIGNALS = f"WITH signals AS ({SIGNAL_TABLE})"

_HAS_VISION = "vision_factor <> -1 AND time_weight > 0"
_HAS_RATING = "explicit_rating <> -1 AND time_weight > 0"
_CLICK_RATES = """
avg(signal) AS ctr,
sum(signal * final_signal_weight) / nullif(sum(final_signal_weight), 0) AS weighted_ctr
"""


def _time_weighted_mean_sql(column: str, where: str) -> str:
    return f"sum({column} * time_weight) FILTER ({where}) / sum(time_weight) FILTER ({where})"


def _top_ten_sql(
    aggregations: str, by: str, where: str = "true", having: str = "true"
) -> str:
    return f"""
    {_SIGNALS}
    SELECT row_number() OVER (ORDER BY {by} DESC NULLS LAST, series_id)::INT AS rank, *
    FROM (SELECT series_id, {aggregations} FROM signals WHERE {where} GROUP BY 1 HAVING {having})
    QUALIFY rank <= 10
    """


SIGNAL_SUMMARY = f"""
{_SIGNALS}
SELECT interaction_type, count(*) AS n_rows,
       n_rows / (SELECT count(interaction_type) FROM signals) AS share,
       count(DISTINCT user_id) AS n_users, count(DISTINCT series_id) AS n_items
FROM signals WHERE interaction_type IS NOT NULL GROUP BY 1
UNION ALL
SELECT 'total', count(*), NULL, count(DISTINCT user_id), count(DISTINCT series_id) FROM signals
"""

SIGNAL_WEIGHT_HISTOGRAMS = histogram_sql(
    f"""
    {_SIGNALS}
    SELECT if(interaction_type = 'impressions', 'impressions', 'interactions') AS scope,
           final_signal_weight AS x
    FROM signals
    UNION ALL SELECT 'total', final_signal_weight FROM signals
    """,
    50,
    "scope",
)

ITEM_SCORECARD = f"""
{_SIGNALS}
SELECT series_id, count(*) AS n_actions, sum(signal)::BIGINT AS n_positive,
       count(*) FILTER (interaction_type = 'purchases') AS n_purchases, {_CLICK_RATES},
       count(*) FILTER ({_HAS_VISION}) AS n_vision,
       {_time_weighted_mean_sql("vision_factor", _HAS_VISION)} AS weighted_mean_vision_factor,
       count(*) FILTER ({_HAS_RATING}) AS n_ratings,
       {_time_weighted_mean_sql("explicit_rating", _HAS_RATING)} AS weighted_mean_rating
FROM signals GROUP BY series_id
"""

TOP_BY_VISION_MEAN = _top_ten_sql(
    f"""count(*) AS n, avg(vision_factor) AS mean_vision_factor,
    {_time_weighted_mean_sql("vision_factor", "true")} AS weighted_mean_vision_factor""",
    by="round(weighted_mean_vision_factor, 9)",
    where=_HAS_VISION,
    having="n >= 30",
)

TOP_BY_VISION_SUM = _top_ten_sql(
    "count(*) AS n, sum(vision_factor) AS sum_vision_factor",
    by="round(sum_vision_factor, 4)",
    where=_HAS_VISION,
)

TOP_BY_RATING = _top_ten_sql(
    f"""count(*) AS n, avg(explicit_rating) AS mean_rating,
    {_time_weighted_mean_sql("explicit_rating", "true")} AS weighted_mean_rating""",
    by="round(weighted_mean_rating, 9)",
    where=_HAS_RATING,
    having="n >= 10",
)

TOP_BY_PURCHASES = " UNION ALL ".join(
    f"SELECT '{basis}' AS basis, * FROM ({_top_ten_sql('count(*) AS n', by='n', where=condition)})"
    for basis, condition in (
        ("purchases", "interaction_type = 'purchases'"),
        ("not_purchases", "interaction_type IS DISTINCT FROM 'purchases'"),
    )
)

TOP_BY_SIGNAL = _top_ten_sql(
    "sum(signal)::BIGINT AS n_interactions", by="n_interactions"
)

TOP_BY_CTR = _top_ten_sql(
    f"count(*) AS n_actions, {_CLICK_RATES}", by="round(weighted_ctr, 9)"
)

TOP_BY_CTR_IMPRESSED = _top_ten_sql(
    f"count(*) AS n_actions, {_CLICK_RATES}",
    by="round(weighted_ctr, 9)",
    having="ctr <> 1",
)
