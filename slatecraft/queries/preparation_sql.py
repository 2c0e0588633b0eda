"""DuckDB SQL for the results of `slatecraft.queries.preparation`.

Which list gets which `list_id` is open, so these statements leave that column out.
"""

FILTERED_VIEWS = """
SELECT epoch_ms(utc_ts_milliseconds) AS timestamp, user_id, series_id, recommendation_id
FROM interactions
WHERE item_type = 0 AND interaction_type = 0
QUALIFY row_number() OVER (
    PARTITION BY utc_ts_milliseconds, user_id ORDER BY coalesce(recommendation_id, -1), series_id
) = 1
"""

LABELLED_ROWS = f"""
SELECT timestamp, user_id AS "user", item, if(item = series_id, 1, 0) AS target
FROM ({FILTERED_VIEWS}) JOIN (
    SELECT recommendation_id,
           unnest(if(len(recommended_series_list) > 0, recommended_series_list, [NULL])) AS item
    FROM impressions
) USING (recommendation_id)
"""


def _left_pad_sql(list_expr: str, padding_expr: str) -> str:
    return (
        f"list_concat(list_resize([]::BIGINT[], 10, {padding_expr}), {list_expr})[-10:]"
    )


def preparation_ctes(split_date: str = "2019-04-09") -> str:
    """Build the common table expressions for all preparation stages."""
    return f"""
    labelled AS ({LABELLED_ROWS}),
    long_enough AS (
        SELECT * FROM labelled WHERE item IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY timestamp, "user") >= 5
    ),
    train_split AS (SELECT * FROM long_enough WHERE timestamp < TIMESTAMP '{split_date}'),
    validation_split AS (SELECT * FROM long_enough WHERE timestamp >= TIMESTAMP '{split_date}'),
    validation_warm_users AS (SELECT * FROM validation_split SEMI JOIN train_split USING ("user")),
    validation_warm_items AS (
        SELECT * FROM validation_warm_users
        ANTI JOIN (SELECT * FROM validation_warm_users ANTI JOIN train_split USING (item))
        USING (timestamp, "user")
    ),
    user_mapper AS (
        SELECT "user", row_number() OVER (ORDER BY "user") - 1 AS user_idx
        FROM train_split GROUP BY "user"
    ),
    item_mapper AS (
        SELECT item, row_number() OVER (ORDER BY item) - 1 AS item_idx, count(*) OVER () AS padding
        FROM train_split GROUP BY item
    ),
    clicks AS (
        SELECT timestamp, "user", row_number() OVER earlier AS click_no,
               {_left_pad_sql("list(item_idx) OVER earlier", "padding")} AS user_history
        FROM train_split JOIN item_mapper USING (item)
        WHERE target = 1
        WINDOW earlier AS (
            PARTITION BY "user" ORDER BY timestamp ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
        )
    ),
    last_histories AS (
        SELECT "user", user_idx, user_history FROM clicks JOIN user_mapper USING ("user")
        QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY timestamp DESC, click_no) = 1
    ),
    train_final AS (
        SELECT * FROM train_split
        JOIN user_mapper USING ("user") JOIN item_mapper USING (item)
        LEFT JOIN clicks USING (timestamp, "user")
    ),
    validation_final AS (
        SELECT * FROM validation_warm_items
        JOIN last_histories USING ("user") JOIN item_mapper USING (item)
    ),
    popularity AS (
        SELECT item_idx, item, count(*) AS n_shown, sum(target)::BIGINT AS n_clicks,
               sum(target) / count(*) AS ctr
        FROM train_final GROUP BY item_idx, item
    )
    """


WARM_SPLIT = f"""
WITH {preparation_ctes()}
SELECT 'train' AS split, * FROM train_split
UNION ALL SELECT 'validation', * FROM validation_warm_items
"""

ID_MAPPERS = f"""
WITH {preparation_ctes()}
SELECT 'user' AS entity, "user" AS id, user_idx AS idx FROM user_mapper
UNION ALL SELECT 'item', item, item_idx FROM item_mapper
"""

LAST_USER_HISTORIES = (
    f"WITH {preparation_ctes()} SELECT user_idx, user_history FROM last_histories"
)

PROCESSED_ROWS = f"""
WITH {preparation_ctes()}
SELECT 'train' AS split, timestamp, user_idx, item_idx, target, user_history FROM train_final
UNION ALL
SELECT 'validation', timestamp, user_idx, item_idx, target, user_history FROM validation_final
"""

PREPARATION_FUNNEL = f"WITH {preparation_ctes()} " + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT (timestamp, "user")) AS n_lists,
           count(DISTINCT "user") AS n_users, count(DISTINCT item) AS n_items,
           count(*) FILTER (target = 1) AS n_clicks
    FROM {stage}
    """
    for stage in (
        "labelled",
        "long_enough",
        "train_split",
        "validation_split",
        "validation_warm_users",
        "validation_warm_items",
        "train_final",
        "validation_final",
    )
)

LIST_BATCHES = f"""
WITH {preparation_ctes()}
SELECT timestamp, user_idx, list(item_idx ORDER BY item_idx) AS item_idxs,
       list(target ORDER BY item_idx) AS targets, user_history
FROM validation_final GROUP BY timestamp, user_idx, user_history
"""

VIEW_HISTORIES = f"""
SELECT user_id, timestamp, series_id,
       {_left_pad_sql("list(series_id) OVER earlier", "-1")} AS user_history
FROM ({FILTERED_VIEWS})
WINDOW earlier AS (
    PARTITION BY user_id ORDER BY timestamp ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
"""

DROP_OVERLAPPING_SLATES = """
SELECT if(epoch_ms(utc_ts_milliseconds) < TIMESTAMP '2019-04-09', 'train', 'validation') AS split,
       epoch_ms(utc_ts_milliseconds) AS timestamp, recommendation_id, user_id, series_id
FROM interactions
WHERE item_type = 0 AND interaction_type = 0 AND recommendation_id <> -1
QUALIFY count(DISTINCT split) OVER (PARTITION BY recommendation_id) = 1
"""
