"""Train, validation and test splits."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, when

from slatecraft.functions.time import start_of_day
from slatecraft.operators.skew import SaltedJoin
from slatecraft.sources.scratch import materialize


def is_before(day: dt.date) -> Column:
    """Return a predicate that tests whether `timestamp` is before the start of `day`."""
    return col("timestamp") < start_of_day(day)


def split_by_date(split_date: dt.date) -> Column:
    """Assign rows before `split_date` to 'train' and the rest to 'validation'."""
    return when(is_before(split_date), "train").otherwise("validation")


def split_by_position(position_col: str, train_end: int, validation_end: int) -> Column:
    """Assign rows to 'train', 'validation' or 'test' by position. Both end bounds are exclusive."""
    position = col(position_col)
    return (
        when(position < train_end, "train")
        .when(position < validation_end, "validation")
        .otherwise("test")
    )


def drop_overlapping_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop all rows whose `key` appears in both the 'train' split and another split."""
    in_train = col("split") == "train"
    key_flags = df.groupBy(key).agg(
        (bool_or(in_train) & bool_or(~in_train)).alias("on_both")
    )
    overlapping_keys = materialize(key_flags.filter("on_both").select(key))
    joined = SaltedJoin(df, overlapping_keys, key).left_outer(df)
    return joined.filter(col("matched").isNull()).select(*df.columns)
