"""Funnel report of the data remaining after each preparation stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from slatecraft.datasets.lists import explode_items
from slatecraft.datasets.preparation import (
    Preparation,
    compute_click_statistics,
    train_repeat_count,
)
from slatecraft.operators.reshape import fill_missing_combinations, union_with_label


def compute_preparation_funnel(prepared: Preparation) -> DataFrame:
    """Count the rows, lists, users, items and clicks at each preparation stage.

    Rows with a null item are counted only in the first stage.
    """
    stages = {
        "labelled": prepared.all_pieces,
        "long_enough": prepared.long_pieces,
        "train_split": prepared.train_pieces,
        "validation_split": prepared.later_pieces,
        "validation_warm_users": prepared.warm_user_pieces,
        "validation_warm_items": prepared.warm_pieces,
        "train_final": prepared.train_pieces.withColumn("times", train_repeat_count()),
        "validation_final": prepared.validation_pieces,
    }
    chunks = union_with_label(stages, "stage").fillna(1, ["times"])

    user_stats = (
        chunks.groupBy("stage", "user")
        .agg(count_distinct("list_id").alias("n_lists"))
        .groupBy("stage")
        .agg(F.sum("n_lists").alias("n_lists"), count("*").alias("n_users"))
    )
    item_stats = (
        compute_click_statistics(
            explode_items(chunks, keep_gaps=True), ["stage", "item"], col("times")
        )
        .filter(col("item").isNotNull() | (col("stage") == "labelled"))
        .groupBy("stage")
        .agg(
            F.sum("n_shown").alias("n_rows"),
            count("item").alias("n_items"),
            F.sum("n_clicks").alias("n_clicks"),
        )
    )
    count_cols = ["n_rows", "n_lists", "n_users", "n_items", "n_clicks"]
    report = user_stats.join(item_stats, "stage").select("stage", *count_cols)
    return fill_missing_combinations(report, {"stage": list(stages)}, count_cols)
