"""DuckDB SQL for the results of `slatecraft.queries.streams`."""

from slatecraft.queries.exploration_sql import DAILY_STATS
from slatecraft.queries.inference_sql import ANSWER_SCORE_REQUESTS
from slatecraft.queries.labels_sql import USER_ITEM_LABELS
from slatecraft.queries.preparation_sql import LABELLED_ROWS, VIEW_HISTORIES

LABELLED_LISTS_STREAM = LABELLED_ROWS

USER_ITEM_LABELS_STREAM = USER_ITEM_LABELS

DAILY_STATS_STREAM = DAILY_STATS

SCORE_REQUESTS_STREAM = ANSWER_SCORE_REQUESTS

USER_HISTORIES_STREAM = f"""
SELECT * FROM ({VIEW_HISTORIES}) QUALIFY timestamp = max(timestamp) OVER (PARTITION BY user_id)
"""

ITEM_CTR_STREAM = """
SELECT item, count(*) AS n_shown, count(*) FILTER (item = series_id) AS n_clicks,
       n_clicks / n_shown AS ctr
FROM (
    SELECT DISTINCT utc_ts_milliseconds, user_id, recommendation_id, series_id
    FROM interactions WHERE item_type = 0 AND interaction_type = 0
)
JOIN (SELECT recommendation_id, unnest(recommended_series_list) AS item FROM impressions)
USING (recommendation_id)
WHERE item IS NOT NULL GROUP BY item
"""
