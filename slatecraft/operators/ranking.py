"""Top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, lit, row_number, when


def top_rows(
    rows: DataFrame, k: int, order: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """The first `k` rows along `order`, overall or `per` group, with their `rank` from 1.

    Each task passes on only its own first `k` rows of a group, so a large group is cut down
    before the shuffle.
    """
    if not per:
        rows = rows.orderBy(*order).limit(k)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def extreme_rows(
    rows: DataFrame,
    k: int,
    measure: str,
    tie_break: str,
    sides: tuple[str, str],
    per: Sequence[str] = (),
) -> DataFrame:
    """The `k` highest and the `k` lowest rows by `measure`, with `side` and `rank`.

    `sides` names the high and the low end. At both, a tie goes to the lower `tie_break`.
    """
    both = rows.withColumn("side", explode(lit(list(sides))))
    inward = when(col("side") == sides[0], -col(measure)).otherwise(col(measure))
    return top_rows(both, k, [inward, tie_break], per=[*per, "side"])
