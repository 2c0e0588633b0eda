"""Column expressions for probabilities, aggregates and deterministic pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    exp,
    greatest,
    lit,
    log1p,
    md5,
    substring,
    try_divide,
    when,
)


def sigmoid(logit_col: str) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-col(logit_col)))


def log_loss(logit: Column, target: Column) -> Column:
    """Compute binary cross-entropy for a target in [0, 1], stable for any finite logit."""
    return greatest(logit, lit(0.0)) - logit * target + log1p(exp(-F.abs(logit)))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate non-null values into a weighted mean, or null if their weights sum to 0."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def hash_score(*values: Column | str) -> Column:
    """Return a deterministic pseudorandom score: the top 52 MD5 bits of the '|'-joined values."""
    digest = md5(concat_ws("|", *values))
    return conv(substring(digest, 1, 13), 16, 10).cast("bigint")
