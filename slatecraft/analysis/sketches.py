"""Approximate activity metrics that shuffle fixed-size sketches instead of raw ids."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from slatecraft.analysis.activity import explode_by_entity, get_movie_events
from slatecraft.functions.codes import INTERACTION_TYPES, decode

# The error of a frequent-items sketch with m counters is at most this factor times n / m.
_SKETCH_ERROR_FACTOR = 3.5
# Sketches are merged in a two-level tree so that no task receives one from every partition.
_MERGE_BRANCHES = 512


def approximate_reach(interactions: DataFrame, precision: int = 14) -> DataFrame:
    """Count movie events and estimate distinct users and movies per scope, daily and overall.

    Each HyperLogLog sketch has 2 ** `precision` registers; the default gives about 0.8% error.
    Sketches are built once per day and event type, then unioned to produce the rollups.
    """
    daily_sketches = (
        get_movie_events(interactions)
        .groupBy("date", decode("interaction_type", INTERACTION_TYPES).alias("kind"))
        .agg(
            count("*").alias("n_actions"),
            hll_sketch_agg("user_id", precision).alias("users"),
            hll_sketch_agg("series_id", precision).alias("items"),
        )
    )
    return (
        daily_sketches.withColumn(
            "period", explode(array(col("date").cast("string"), lit("all")))
        )
        .withColumn("scope", explode(array_compact(array("kind", lit("total")))))
        .groupBy("period", "scope")
        .agg(
            F.sum("n_actions").alias("n_actions"),
            hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
            hll_sketch_estimate(hll_union_agg("items")).alias("n_items"),
        )
    )


def approximate_most_active(
    interactions: DataFrame, share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Estimate counts for heavy hitters: users and movies with at least `share` of movie events.

    Ids with a share below `share - slack` are never reported. The error in each count is at most
    `slack / 2` times the number of events.
    """
    if not 0 < slack < share:
        raise ValueError("slack must lie between 0 and share")
    n_counters = math.ceil(_SKETCH_ERROR_FACTOR / (slack / 2))
    k = math.ceil(1 / (share - slack))
    sketch = expr(f"approx_top_k_accumulate(id, {n_counters})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {k})"
    )
    return (
        explode_by_entity(get_movie_events(interactions))
        .withColumn("branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("entity", "branch")
        .agg(count("*").alias("n_events"), sketch.alias("sketch"))
        .groupBy("entity")
        .agg(F.sum("n_events").alias("n_events"), top_k.alias("leaders"))
        .select("n_events", "entity", inline("leaders").alias("id", "n"))
        .filter(col("n") >= (share - slack / 2) * col("n_events"))
        .drop("n_events")
    )
