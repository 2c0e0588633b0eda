"""Helpers to union and unpivot DataFrames and fill in missing report rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, recording each row's source table in `label_col`.

    Columns missing from a table are filled with nulls.
    """
    labelled = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def unpivot_cases(cases: Mapping[str, Column], label: str, value: str) -> Column:
    """Return a generator expression that expands a row into one (`label`, `value`) row per case."""
    structs = (
        struct(lit(name).alias(label), col.alias(value)) for name, col in cases.items()
    )
    return inline(array(*structs))


def fill_missing_combinations(
    report: DataFrame, keys: Mapping[str, Sequence], count_cols: Sequence[str]
) -> DataFrame:
    """Return the report with one row for every combination of the given key values.

    Added rows have 0 in `count_cols` and null for all other metrics.
    """
    combinations = report.sparkSession.range(1, numPartitions=1).select()
    for key, values in keys.items():
        combinations = combinations.withColumn(key, explode(lit(list(values))))
    return combinations.join(report, list(keys), "left").fillna(0, list(count_cols))
