"""Train a dot-product model on click counts with implicit alternating least squares (ALS)."""

import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, lit

from slatecraft.datasets.store import Datasets
from slatecraft.models.model import Model
from slatecraft.models.scorers import DotProductScorer
from slatecraft.sources.scratch import enable_checkpoints, materialize

PAIRS_PER_BLOCK = 2_000_000
MIN_BLOCKS = 8


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for implicit ALS.

    A pair with c > 0 clicks has target 1 and weight 1 + `confidence` * c; others have target 0.
    """

    width: int = 64
    iterations: int = 5
    regularization: float = 0.9
    confidence: float = 1.0
    seed: int = 0


def fit_als(datasets: Datasets, settings: AlsSettings) -> Model:
    """Fit a vector per training user and item, keyed by index. Those without clicks get zeros.

    Uses the method of Hu, Koren and Volinsky (2008). It ignores unclicked impressions, so it
    reads far fewer rows than the log-loss models. Spark's implementation supports up to 2**31
    users and 2**31 items.
    """
    spark = datasets.train.sparkSession
    click_counts = materialize(
        datasets.train.filter(col("target") == 1)
        .groupBy("user_idx", "item_idx")
        .count()
    )
    n_pairs = click_counts.count()
    if n_pairs:
        enable_checkpoints(spark)
        als = ALS(
            userCol="user_idx",
            itemCol="item_idx",
            ratingCol="count",
            implicitPrefs=True,
            rank=settings.width,
            maxIter=settings.iterations,
            regParam=settings.regularization,
            alpha=settings.confidence,
            seed=settings.seed,
        )
        als_model = als.setNumBlocks(
            max(MIN_BLOCKS, math.ceil(n_pairs / PAIRS_PER_BLOCK))
        ).fit(click_counts)
        user_factors = als_model.userFactors
        item_factors = als_model.itemFactors
    else:
        user_factors = item_factors = spark.createDataFrame(
            [], "id int, features array<float>"
        )

    def fill_missing_factors(
        mapper: DataFrame, key: str, factors: DataFrame
    ) -> DataFrame:
        zeros = array_repeat(lit(0).cast("float"), settings.width)
        return (
            mapper.select(col(f"{key}_idx").alias(key))
            .join(factors.toDF(key, "vec"), key, "left")
            .select(key, coalesce("vec", zeros).alias("vec"))
        )

    return Model(
        fill_missing_factors(datasets.user_mapper, "user", user_factors),
        fill_missing_factors(datasets.item_mapper, "item", item_factors),
        DotProductScorer(),
        settings.width,
        datasets.padding,
    )
