import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, corr, unix_date

from slatecraft.datasets.batches import build_training_batches
from slatecraft.datasets.preparation import Preparation, PreparationSettings
from slatecraft.datasets.store import fill_null_history, read_datasets, write_datasets
from slatecraft.operators.numbering import DuplicateKeyError
from slatecraft.plans import data
from slatecraft.queries import labels, labels_sql, preparation, preparation_sql
from slatecraft.sources import versions
from slatecraft.sources.tables import read_published, read_raw_logs
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import event, make_slate, write_tables


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request, like_a_cluster):
    return request.getfixturevalue(request.param)


def get_validated_list_ids(df, user_col):
    """Assert that list IDs map one-to-one to (timestamp, user) pairs and return the sorted IDs."""
    lists = df.select("list_id", "timestamp", user_col).distinct().collect()
    assert (
        len(lists) == len({row[0] for row in lists}) == len({row[1:] for row in lists})
    )
    return sorted(row.list_id for row in lists)


def is_in_time_order(version_dir, table_name):
    timestamps = pq.read_table(f"{version_dir}/{table_name}.parquet")[
        "timestamp"
    ].to_pylist()
    return timestamps == sorted(timestamps)


def test_labelled_lists_have_contiguous_ids(spark, data_dir):
    df = preparation.labelled_lists(spark, data_dir)
    assert_same_rows(
        df.drop("list_id"), run_sql(preparation_sql.LABELLED_ROWS, data_dir)
    )
    ids = get_validated_list_ids(df, "user")
    assert ids == list(range(len(ids)))


def test_processed_rows_match_reference_sql(spark, data_dir):
    df = preparation.process_data(spark, data_dir)
    assert_same_rows(
        df.drop("list_id"), run_sql(preparation_sql.PROCESSED_ROWS, data_dir)
    )
    get_validated_list_ids(df, "user_idx")


def test_process_with_custom_settings(spark, tmp_path):
    items_by_slate = {1: [10, 20], 2: [20, 30, 20], 3: [10], 4: [10, 99]}
    tables = {
        "impressions": [make_slate(*row) for row in items_by_slate.items()],
        "interactions": [
            event("2020-01-01", user=5, series=10, slate=1),
            event(
                "2020-01-02", user=5, series=20, slate=2
            ),  # Shown twice, so counts as two clicks.
            event("2020-01-03", user=5, series=77, slate=1),  # List has no clicks.
            event(
                "2020-01-04", user=5, series=10, slate=3
            ),  # List is shorter than list_size.
            event("2020-01-05", user=6, series=77, slate=1),
            event("2020-02-01", user=5, series=20, slate=1),
            event(
                "2020-02-02", user=5, series=10, slate=4
            ),  # List has an item unseen in training.
            event(
                "2020-02-03", user=6, series=10, slate=1
            ),  # User has no training clicks.
            event(
                "2020-02-04", user=8, series=10, slate=1
            ),  # User is unseen in training.
        ],
    }
    settings = PreparationSettings(
        list_size=2, split_date=dt.date(2020, 2, 1), history_size=2
    )
    data.process(
        spark, write_tables(tmp_path / "in", tables), f"{tmp_path}/out", settings
    )
    datasets = read_datasets(spark, f"{tmp_path}/out")

    def count_by_day_and_history(df):
        return Counter(
            (row.timestamp.day, str(row.user_history)) for row in df.collect()
        )

    assert sorted(datasets.item_mapper.collect()) == [(10, 0), (20, 1), (30, 2)]
    assert sorted(datasets.user_mapper.collect()) == [(5, 0), (6, 1)]
    assert count_by_day_and_history(datasets.train) == {
        (1, "[3, 3]"): 2,
        (2, "[3, 0]"): 3,
        (2, "[0, 1]"): 3,
        (3, "None"): 2,
        (5, "None"): 2,
    }
    assert count_by_day_and_history(datasets.validation) == {(1, "[3, 0]"): 2}
    assert datasets.last_user_histories.collect() == [(0, [3, 0])]


def test_splitting_hot_keys_preserves_results(
    spark, odd_dir, like_a_cluster, hot_above
):
    hot_above(2)
    processed_df = preparation.process_data(spark, odd_dir).drop("list_id")
    assert_same_rows(processed_df, run_sql(preparation_sql.PROCESSED_ROWS, odd_dir))
    histories_df = preparation.view_histories(spark, odd_dir)
    assert_same_rows(histories_df, run_sql(preparation_sql.VIEW_HISTORIES, odd_dir))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_datasets_are_written_in_time_order(
    spark, odd_dir, tmp_path, like_a_cluster, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    for job in (data.process, data.build_pointwise):
        version_dir = job(spark, odd_dir, str(tmp_path))
        assert is_in_time_order(version_dir, "train") and is_in_time_order(
            version_dir, "validation"
        )


def test_rerun_publishes_new_dataset_version(spark, odd_dir, tmp_path):
    first_dir = data.process(spark, odd_dir, str(tmp_path))
    second_dir = data.process(
        spark, odd_dir, str(tmp_path), PreparationSettings(list_size=9)
    )
    row_counts = [
        read_datasets(spark, path).train.count()
        for path in (first_dir, second_dir, str(tmp_path))
    ]
    assert row_counts[0] > row_counts[1] == row_counts[2] > 0


def test_mapper_with_duplicate_id_is_not_published(spark, odd_dir, tmp_path):
    class DuplicateUserPreparation(Preparation):
        @property
        def user_mapper(self):
            return super().user_mapper.union(super().user_mapper.limit(1))

    with pytest.raises(DuplicateKeyError):
        write_datasets(
            spark,
            DuplicateUserPreparation(read_raw_logs(spark, odd_dir)),
            str(tmp_path),
        )
    assert versions.find_current_version(spark, str(tmp_path)) is None


def test_training_batches_are_deterministic_shuffle_of_train_rows(
    spark, sample_dir, like_a_cluster
):
    prepared = preparation.prepare(spark, sample_dir)
    batches_df = preparation.training_batches(spark, sample_dir)
    train_df = prepared.train.withColumn(
        "user_history", fill_null_history(10, prepared.padding)
    )
    assert_same_rows(
        batches_df.drop("batch_no", "batch_size"), train_df.drop("list_id")
    )

    batch_size = math.isqrt(train_df.count())
    expected = Counter((i // batch_size, batch_size) for i in range(train_df.count()))
    assert Counter(batches_df.select("batch_no", "batch_size").collect()) == expected
    columns = [unix_date(col("timestamp").cast("date")), "user_idx", "target"]
    correlations = batches_df.agg(
        *(corr("batch_no", column) for column in columns)
    ).first()
    assert max(map(abs, correlations)) < 0.03
    assert_same_rows(
        build_training_batches(train_df.repartition(3), 10, prepared.padding),
        batches_df,
    )


@pytest.mark.parametrize("job", [data.build_pointwise, data.build_pairwise])
def test_validation_and_test_sets_are_equal(spark, odd_dir, tmp_path, job):
    version_dir = job(spark, odd_dir, str(tmp_path))
    test_df, validation_df = (
        read_published(spark, version_dir, name) for name in ("test", "validation")
    )
    assert not test_df.isEmpty()
    assert_same_rows(test_df, validation_df)


def test_bpr_triples_are_sampled_uniformly(spark, sample_dir):
    population = run_sql(labels_sql.BPR_DATASET, sample_dir).to_pandas()
    sample = labels.bpr_sampled(spark, sample_dir).toPandas()
    triples_per_user = population.groupby("user_idx").size()
    assert sample.groupby("user_idx").size().equals(triples_per_user.clip(upper=1000))
    assert (sample.n_population == sample.user_idx.map(triples_per_user)).all()
    assert len(sample.drop_duplicates().merge(population)) == len(sample)
    for sort_cols in (["item_neg", "item_pos"], ["item_pos", "item_neg"]):
        ranks = population.sort_values(sort_cols).groupby("user_idx").cumcount()
        ranked_sample = sample[sample.n_population > 1000].merge(
            population.assign(place=ranks)
        )
        assert (
            ranked_sample.place < ranked_sample.n_population / 2
        ).mean() == pytest.approx(0.5, abs=0.02)
