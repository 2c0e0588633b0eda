"""DuckDB SQL for the results of `slatecraft.queries.labels`."""

from slatecraft.queries.loading_sql import READ_IMPRESSIONS_CSV, READ_INTERACTIONS_CSV


def _labels(events: str, slates: str) -> str:
    return f"""
    SELECT user_id AS "user", item, max(if(item = series_id, 1, 0)) AS target,
           max(utc_ts_milliseconds) AS ms
    FROM {events}
    JOIN (SELECT recommendation_id, unnest(recommended_series_list) AS item FROM {slates})
    USING (recommendation_id)
    WHERE interaction_type = 0 AND recommendation_id <> -1 AND item IS NOT NULL
    GROUP BY user_id, item
    """


USER_ITEM_LABELS = f"""
SELECT * EXCLUDE (ms), epoch_ms(ms) AS timestamp FROM ({_labels("interactions", "impressions")})
"""

_SPLIT_CTES = f"""
labels AS (
    SELECT *, if(timestamp < TIMESTAMP '2019-04-14', 'train', 'validation') AS split
    FROM ({USER_ITEM_LABELS})
),
train AS (SELECT * FROM labels WHERE split = 'train'),
paired AS (SELECT * FROM train QUALIFY count(DISTINCT target) OVER (PARTITION BY "user") = 2)
"""


def _indexed_labels_sql(
    index_source: str, user_order: str = '"user"', item_order: str = "item"
) -> str:
    return f"""
    SELECT * FROM labels
    JOIN (SELECT "user", row_number() OVER (ORDER BY {user_order}) - 1 AS user_idx
          FROM {index_source} GROUP BY "user") USING ("user")
    JOIN (SELECT item, row_number() OVER (ORDER BY {item_order}) - 1 AS item_idx
          FROM {index_source} GROUP BY item) USING (item)
    """


POINTWISE_DATASET = f"""
WITH {_SPLIT_CTES}
SELECT split, user_idx, item_idx, target, timestamp FROM ({_indexed_labels_sql("train")})
"""

BPR_DATASET = f"""
WITH {_SPLIT_CTES}, earlier AS ({_indexed_labels_sql("paired")} WHERE split = 'train')
SELECT user_idx, neg.item_idx AS item_neg, pos.item_idx AS item_pos
FROM earlier neg JOIN earlier pos USING (user_idx)
WHERE neg.target = 0 AND pos.target = 1
"""

BPR_VALIDATION = f"""
WITH {_SPLIT_CTES}
SELECT user_idx, item_idx, target FROM ({_indexed_labels_sql("paired")}) WHERE split = 'validation'
"""

CSV_DATASET = f"""
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY ms, "user", item) AS place,
           least(1000000, 5 * count(*) OVER () // 6) AS cut
    FROM ({_labels(f"({READ_INTERACTIONS_CSV})", f"({READ_IMPRESSIONS_CSV})")})
), labels AS (
    SELECT *, CASE WHEN place <= cut THEN 'train'
                   WHEN place <= cut + cut // 10 THEN 'validation' ELSE 'test' END AS split
    FROM placed
), train AS (SELECT * FROM labels WHERE split = 'train')
SELECT split, user_idx, item_idx, target FROM ({_indexed_labels_sql("train", "min(place)", "min(place)")})
"""
