"""Baseline rankings for comparison with trained models."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, posexplode

from slatecraft.datasets.lists import explode_items
from slatecraft.datasets.preparation import compute_click_statistics, train_repeat_count
from slatecraft.evaluation.metrics import mean_metrics
from slatecraft.functions.numeric import hash_score
from slatecraft.functions.time import epoch_ms
from slatecraft.operators.ranking import select_top_and_bottom_k
from slatecraft.operators.reshape import fill_missing_combinations, unpivot_cases
from slatecraft.session import run_concurrently
from slatecraft.sources.scratch import materialize


def baseline_metrics(validation: DataFrame, item_statistics: DataFrame) -> DataFrame:
    """Compute mean AUROC and NDCG for five strategies in one pass over the validation rows.

    The worst and best possible rankings provide lower and upper bounds. Lists with no clicks
    cannot be evaluated and are counted in `n_rejected`.
    """
    strategies = {
        "Worst model": 1 - col("target"),
        "Random model": hash_score(epoch_ms("timestamp"), "user_idx", "item_idx"),
        "Popularity-based model (by #clicks)": col("n_clicks"),
        "Popularity-based model (by ctr)": col("ctr"),
        "Best model": col("target"),
    }
    # Identify strategies by index rather than by name to reduce shuffle size.
    scores = posexplode(array(*strategies.values())).alias("number", "score")
    scored = validation.join(item_statistics, "item_idx").select(
        "list_id", "target", scores
    )
    report = mean_metrics(scored, ["number"]).select(
        lit(list(strategies))[col("number")].alias("strategy"),
        "auroc",
        "ndcg",
        "n_lists",
        col("n_skipped").alias("n_rejected"),
    )
    return fill_missing_combinations(
        report, {"strategy": list(strategies)}, ["n_lists", "n_rejected"]
    )


def get_top_and_bottom_items(item_statistics: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most and `k` least clicked items, with `side` set to 'top' or 'bottom'."""
    ranked = select_top_and_bottom_k(
        item_statistics, k, "n_clicks", "item_idx", ("top", "bottom")
    )
    return ranked.select("side", "rank", "item_idx", "n_clicks", "ctr")


def backtest(
    chunks: DataFrame, split_dates: Sequence[dt.date], days: int = 7
) -> DataFrame:
    """Evaluate both popularity baselines over a window of `days` starting at each split date.

    `chunks` must already be filtered by minimum list length. They are aggregated once, by item
    and day and by user, and those aggregates are reused for every split date.
    """
    lists = chunks.withColumn("date", col("timestamp").cast("date"))
    split_date_col = explode(lit(sorted(set(split_dates))))
    is_train = col("date") < col("split_date")

    items = (
        compute_click_statistics(
            explode_items(lists), ["item", "date"], train_repeat_count()
        )
        .withColumn("split_date", split_date_col)
        .filter(is_train)
        .groupBy("split_date", "item")
        .agg(
            F.sum("n_clicks").alias("clicks"),
            (F.sum("n_clicks") / F.sum("n_shown")).alias("ctr"),
        )
    )
    users = (
        lists.filter(col("n_clicks") > 0)
        .groupBy("user")
        .agg(F.min("date").alias("since"))
    )
    items, users = run_concurrently(
        chunks.sparkSession, [lambda: materialize(items), lambda: materialize(users)]
    )

    validation = (
        lists.withColumn("split_date", split_date_col)
        .filter(~is_train & (col("date") < date_add("split_date", days)))
        .join(users, "user")
        .filter(col("since") < col("split_date"))
    )
    # An item not seen in train gets a null score, which excludes its entire list from the means.
    strategies = {"n_clicks": col("clicks").cast("double"), "ctr": col("ctr")}
    scored = (
        explode_items(validation)
        .join(items, ["split_date", "item"], "left")
        .select(
            "split_date",
            "list_id",
            "target",
            unpivot_cases(strategies, "strategy", "score"),
        )
    )
    keys = {"split_date": sorted(set(split_dates)), "strategy": list(strategies)}
    report = mean_metrics(scored, list(keys)).select(*keys, "n_lists", "auroc", "ndcg")
    return fill_missing_combinations(report, keys, ["n_lists"])
