"""Equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
)

from slatecraft.sources.scratch import materialize


def compute_histogram(
    df: DataFrame,
    value_col: str,
    n_bins: int,
    per: Sequence[str] = (),
    times: Column | int = 1,
) -> DataFrame:
    """Count non-null values in `n_bins` equal-width bins between their minimum and maximum.

    Each `per` group has its own range and gets every bin, including empty ones. The last bin
    includes its upper bound, and a single distinct value gets a range of width 1 centered on it.
    Each row is weighted by `times`.

    The input is scanned once: both ranges and bins are derived from the materialized value counts.
    """
    counts = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*per, col(value_col).cast("double").alias("x"))
        .agg(F.sum(lit(times)).alias("n"))
    ).select(struct(*per).alias("group"), "x", "n")

    margin = when(F.min("x") == F.max("x"), 0.5).otherwise(0.0)
    bounds = struct(
        (F.min("x") - margin).alias("lo"), (F.max("x") + margin).alias("hi")
    )
    ranges = counts.groupBy("group").agg(bounds.alias("range"))
    if per:
        counts_with_range = counts.join(ranges, "group")
    else:
        counts_with_range = counts.withColumn("range", ranges.select("range").scalar())

    lo = col("range.lo")
    width = col("range.hi") - col("range.lo")
    bin_index = least(lit(n_bins - 1), floor((col("x") - lo) * n_bins / width)).cast(
        "int"
    )
    all_bins = explode(sequence(lit(0), lit(n_bins - 1)))
    return (
        counts_with_range.select("group", "range", bin_index.alias("bin"), "n")
        .unionByName(ranges.select("*", all_bins.alias("bin"), lit(0).alias("n")))
        .groupBy("group", "range", "bin")
        .agg(F.sum("n").alias("n"))
        .select(
            "group.*",
            "bin",
            (lo + col("bin") * width / n_bins).alias("bin_start"),
            (lo + (col("bin") + 1) * width / n_bins).alias("bin_end"),
            "n",
        )
    )
