"""DuckDB SQL for the results of `slatecraft.queries.evaluation`."""

from slatecraft.queries.inference_sql import (
    HISTORY_USERS,
    MODEL,
    top_ten_sql,
    with_dot_product,
    with_network,
)
from slatecraft.queries.preparation_sql import preparation_ctes


def _list_metrics_sql(scored_sql: str) -> str:
    """Build SQL for per-list AUROC and NDCG by comparing each clicked row with its whole list."""
    return f"""
    WITH scored AS (
        SELECT timestamp, user_idx, target, score, row_number() OVER () AS row_no FROM ({scored_sql})
    ), per_click AS (
        SELECT timestamp, user_idx, count(*) AS n,
               count(*) FILTER (other.score > click.score) AS above,
               count(*) FILTER (other.score = click.score) AS tied,
               avg((sign(click.score - other.score) + 1) / 2) FILTER (other.target = 0) AS won
        FROM scored click JOIN scored other USING (timestamp, user_idx)
        WHERE click.target = 1
        GROUP BY timestamp, user_idx, click.row_no
    )
    SELECT timestamp, user_idx, max(n) AS n_rows, count(*) AS n_clicks,
           coalesce(avg(won), 0) AS auroc,
           sum(list_avg([1 / log2(p + 2) FOR p IN range(above, above + tied)]))
               / list_sum([1 / log2(p + 2) FOR p IN range(count(*))]) AS ndcg
    FROM per_click GROUP BY timestamp, user_idx
    """


def _scored_validation_sql(score_expr: str) -> str:
    return (
        f"SELECT *, {score_expr} AS score FROM validation_final NATURAL JOIN popularity"
    )


ITEM_POPULARITY = f"WITH {preparation_ctes()} SELECT * FROM popularity"

POPULARITY_EXTREMES = f"WITH {preparation_ctes()} " + " UNION ALL ".join(f"""
    SELECT '{side}' AS side, row_number() OVER (ORDER BY n_clicks {direction}, item_idx)::INT AS rank,
           item_idx, n_clicks, ctr
    FROM popularity QUALIFY rank <= 20
    """ for side, direction in (("top", "DESC"), ("bottom", "ASC")))

LIST_METRICS = f"WITH {preparation_ctes()} SELECT * FROM ({_list_metrics_sql(_scored_validation_sql('ctr'))})"

_N_LISTS = "(SELECT count(DISTINCT (timestamp, user_idx)) FROM validation_final)"

_STRATEGIES = {
    "Worst model": "1 - target",
    "Random model": (
        "('0x' || md5(concat_ws('|', epoch_ms(timestamp), user_idx, item_idx))[:13])::BIGINT"
    ),
    "Popularity-based model (by #clicks)": "n_clicks",
    "Popularity-based model (by ctr)": "ctr",
    "Best model": "target",
}

EVALUATE_BASELINES = f"WITH {preparation_ctes()} " + " UNION ALL ".join(f"""
    SELECT '{strategy}' AS strategy, avg(auroc) AS auroc, avg(ndcg) AS ndcg, count(*) AS n_lists,
           {_N_LISTS} - count(*) AS n_rejected
    FROM ({_list_metrics_sql(_scored_validation_sql(score_expr))})
    """ for strategy, score_expr in _STRATEGIES.items())

BASELINE_BACKTEST = " UNION ALL ".join(
    f"""(
    WITH {preparation_ctes(split_date)}
    SELECT DATE '{split_date}' AS split_date, '{strategy}' AS strategy, count(*) AS n_lists,
           avg(auroc) AS auroc, avg(ndcg) AS ndcg
    FROM ({_list_metrics_sql(_scored_validation_sql(strategy))}) WHERE timestamp < DATE '{split_date}' + 7
    )"""
    for split_date in ("2019-03-19", "2019-03-26", "2019-04-02", "2019-04-09")
    for strategy in ("n_clicks", "ctr")
)

_VARIANT_SPECS = {
    "mf": (with_dot_product, "users"),
    "mlp": (with_network, "users"),
    "mf_history": (with_dot_product, "history_users"),
    "mlp_history": (with_network, "history_users"),
}

_SHOWN_PAIRS = """
SELECT * FROM shown LEFT JOIN {} USING (user_id)
LEFT JOIN (SELECT series_id, vec::DOUBLE[] AS item_vec FROM item_factors WHERE series_id <> -1)
    USING (series_id)
"""

_VARIANT_LOGITS_CTES = f"""
{preparation_ctes()}, {MODEL}, {HISTORY_USERS},
shown AS (
    SELECT timestamp, user_idx, "user" AS user_id, item AS series_id, target FROM validation_final
),
""" + ", ".join(
    f"{variant} AS ({score_fn(_SHOWN_PAIRS.format(users_cte))})"
    for variant, (score_fn, users_cte) in _VARIANT_SPECS.items()
)

_ALL_VARIANTS = " UNION ALL ".join(
    f"SELECT '{variant}' AS model, * FROM {variant}" for variant in _VARIANT_SPECS
)

SCORE_VALIDATION_ROWS = f"""
WITH {_VARIANT_LOGITS_CTES}
SELECT timestamp, user_id, series_id, target,
       {", ".join(f"max(logit) FILTER (model = '{variant}') AS {variant}_logit" for variant in _VARIANT_SPECS)}
FROM ({_ALL_VARIANTS})
GROUP BY timestamp, user_id, series_id, target
"""

EVALUATE_STORED_MODEL = f"WITH {_VARIANT_LOGITS_CTES} " + " UNION ALL ".join(f"""(
    WITH counted AS (
        SELECT *, logit AS score FROM {variant}
        WINDOW same_list AS (PARTITION BY timestamp, user_idx)
        QUALIFY max(target) OVER same_list = 1 AND bool_and(logit IS NOT NULL) OVER same_list
    )
    SELECT '{variant}' AS model, count(*) AS n_lists, (SELECT count(*) FROM counted) AS n_rows,
           {_N_LISTS} - count(*) AS n_skipped,
           (SELECT avg(ln(1 + exp(logit)) - logit * target) FROM counted) AS log_loss,
           avg(auroc) AS auroc, avg(ndcg) AS ndcg
    FROM ({_list_metrics_sql("SELECT * FROM counted")})
    )""" for variant in _VARIANT_SPECS)

STORED_MODEL_CALIBRATION = f"""
WITH {_VARIANT_LOGITS_CTES}
SELECT model, least(floor(10 * p), 9)::INT AS bin, count(*) AS n_rows, avg(p) AS mean_prediction,
       avg(target) AS ctr
FROM (SELECT *, 1 / (1 + exp(-logit)) AS p FROM ({_ALL_VARIANTS}) WHERE logit IS NOT NULL)
GROUP BY model, bin
"""

_CANDIDATE_PAIRS = (
    "SELECT * FROM (SELECT * FROM users SEMI JOIN cases USING (user_id)), items"
)

RECOMMENDATION_HIT_RATE = f"""
WITH {preparation_ctes()}, {MODEL},
cases AS (
    SELECT DISTINCT user_id, item AS series_id
    FROM validation_final JOIN users ON user_id = "user" WHERE target = 1
),
mf AS ({top_ten_sql(with_dot_product(_CANDIDATE_PAIRS))}),
popular AS (SELECT item AS series_id, 1 AS rank FROM popularity ORDER BY n_clicks DESC, 1 LIMIT 10)
""" + " UNION ALL ".join(
    f"""
    SELECT '{strategy}' AS strategy, count(DISTINCT user_id) AS n_users, count(*) AS n_cases,
           count(rank) AS n_hits, count(rank) / nullif(count(*), 0) AS hit_rate
    FROM cases NATURAL LEFT JOIN {strategy}
    """ for strategy in ("mf", "popular")
)
