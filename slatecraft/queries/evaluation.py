"""Queries that evaluate baseline rankings and the stored model on the validation lists."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slatecraft.datasets.lists import explode_items
from slatecraft.datasets.preparation import Preparation
from slatecraft.evaluation import baselines, metrics, stored_model
from slatecraft.models.model import Model, load_model
from slatecraft.models.settings import Variant
from slatecraft.plans import reports
from slatecraft.queries.preparation import prepare, publish_processed_datasets
from slatecraft.session import run_concurrently
from slatecraft.sources.scratch import scratch_path
from slatecraft.sources.tables import read_published

BACKTEST_WEEKS = 4


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impression count, click count and click-through rate of each training item."""
    item_stats = prepare(spark, data_dir).item_statistics
    return item_stats.select("item_idx", "item", "n_shown", "n_clicks", "ctr")


def popularity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 and bottom 20 training items by click count."""
    return baselines.get_top_and_bottom_items(prepare(spark, data_dir).item_statistics)


def list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUROC and NDCG per validation list with clicks, ranking items by training CTR."""
    prepared = prepare(spark, data_dir)
    scores = prepared.item_statistics.select("item", col("ctr").alias("score"))
    scored = explode_items(prepared.validation_pieces).join(scores, "item")
    per_list_metrics = metrics.list_metrics(scored, ["timestamp", "user_idx"])
    return per_list_metrics.filter(col("n_clicks") > 0).drop("loss")


def evaluate_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AUROC and NDCG for five baseline rankings on the published datasets."""
    datasets_dir = publish_processed_datasets(spark, data_dir)
    version = reports.evaluate_baselines(
        spark, datasets_dir, scratch_path(spark, "baselines")
    )
    return read_published(spark, version, "baseline_metrics")


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the popularity baselines on four weekly splits ending at the default split date."""
    prepared = prepare(spark, data_dir)
    end_date = prepared.settings.split_date
    split_dates = [
        end_date - dt.timedelta(weeks=offset) for offset in range(BACKTEST_WEEKS)
    ]
    return baselines.backtest(prepared.long_pieces, split_dates)


def score_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logits for the validation impressions with all four stored model variants."""
    prepared, model = _load_preparation_and_model(spark, data_dir, Variant.MLP)
    impressions = explode_items(prepared.validation_pieces).select(
        "timestamp", "user", "item", "target"
    )
    scored = stored_model.score_variants(impressions.distinct(), prepared, model)
    return scored.withColumnsRenamed({"user": "user_id", "item": "series_id"})


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, AUROC and NDCG for all four stored model variants."""
    return stored_model.compute_variant_metrics(_score_model_variants(spark, data_dir))


def stored_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed CTR in ten bins for all four stored model variants."""
    return stored_model.compute_calibration(_score_model_variants(spark, data_dir))


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate@10 on validation clicks for the stored model and the popularity baseline."""
    return stored_model.compute_hit_rates(
        *_load_preparation_and_model(spark, data_dir, Variant.MF)
    )


def _load_preparation_and_model(
    spark: SparkSession, data_dir: str, variant: Variant
) -> tuple[Preparation, Model]:
    tasks = [
        lambda: prepare(spark, data_dir),
        lambda: load_model(spark, data_dir, variant),
    ]
    return tuple(run_concurrently(spark, tasks))


def _score_model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, model = _load_preparation_and_model(spark, data_dir, Variant.MLP)
    impressions = explode_items(prepared.validation_pieces).select(
        "list_id", "user", "item", "target"
    )
    return stored_model.score_variants(impressions, prepared, model)
