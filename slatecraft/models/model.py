"""Click model definition and persistence.

A model folder contains the tables `user_factors` and `item_factors`, keyed by raw ids, plus
`mlp_weights` for network models. One row of `item_factors` (series -1 by default) is the padding
vector for short histories rather than a real title. Models saved by this module also include a
`settings.json`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Any, Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from slatecraft.functions.codes import MISSING
from slatecraft.models.scorers import DotProductScorer, Network, Scorer
from slatecraft.models.settings import Variant
from slatecraft.session import run_concurrently
from slatecraft.sources import files, schemas, versions
from slatecraft.sources.tables import read_table, create_small_table, write_tables


class Indexing(Protocol):
    """Mappings from raw ids to dense indices for one data preparation run."""

    user_mapper: DataFrame
    item_mapper: DataFrame
    padding: int


@dataclass(frozen=True)
class Model:
    """A scorer and its embedding tables, (`user`, `vec`) and (`item`, `vec`), of dimension `width`.

    For history-based models, `users` is None until history vectors are supplied. `padding` is
    the `item` id of the padding vector.
    """

    users: DataFrame | None
    items: DataFrame
    scorer: Scorer
    width: int
    padding: int = MISSING

    @property
    def candidates(self) -> DataFrame:
        """Item vectors, excluding the padding vector."""
        return self.items.filter(col("item") != self.padding)

    def by_index(self, indexing: Indexing) -> "Model":
        """Return this model keyed by dense indices, dropping vectors with unmapped ids."""
        users = indexing.user_mapper.select("user", "user_idx")
        items = indexing.item_mapper.select("item", "item_idx")
        return self._rekeyed(users, items, indexing.padding)

    def by_raw_id(self, indexing: Indexing) -> "Model":
        """Return this model keyed by raw ids. Inverse of `by_index`."""
        users = indexing.user_mapper.select("user_idx", "user")
        items = indexing.item_mapper.select("item_idx", "item")
        (padding_id,) = items.agg(least(F.min("item") - 1, lit(MISSING))).first()
        # Models are saved concurrently, and without the hints each would broadcast the mappers.
        return self._rekeyed(
            users.hint("shuffle_hash"), items.hint("shuffle_hash"), padding_id
        )

    def _rekeyed(
        self, user_mapping: DataFrame, item_mapping: DataFrame, padding: int
    ) -> "Model":
        def remap_keys(vectors: DataFrame, key: str, mapping: DataFrame) -> DataFrame:
            joined = vectors.join(mapping.toDF(key, "new_key"), key)
            return joined.select(col("new_key").alias(key), "vec")

        padding_row = self.items.filter(col("item") == self.padding).withColumn(
            "item", lit(padding)
        )
        items = remap_keys(self.candidates, "item", item_mapping).unionByName(
            padding_row
        )
        users = (
            None if self.users is None else remap_keys(self.users, "user", user_mapping)
        )
        return replace(self, users=users, items=items, padding=padding)


def load_model(spark: SparkSession, folder: str, variant: str | None = None) -> Model:
    """Load a model as the given variant, defaulting to the variant it was trained as.

    Raises an error if the variant is unknown.
    """
    folder = versions.find_current_version(spark, folder) or folder
    has_settings = files.exists(spark, f"{folder}/settings.json")
    settings = files.read_json(spark, f"{folder}/settings.json") if has_settings else {}
    model_variant = Variant(variant or settings.get("variant"))

    def load_users() -> DataFrame | None:
        if model_variant.uses_history:
            return None
        return read_table(spark, folder, "user_factors").toDF("user", "vec")

    def load_items() -> tuple[DataFrame, int]:
        vectors = read_table(spark, folder, "item_factors").toDF("item", "vec")
        width = settings.get("width") or max(
            (len(row.vec) for row in vectors.take(1)), default=0
        )
        return vectors, width

    def load_scorer() -> Scorer:
        if not model_variant.uses_network:
            return DotProductScorer()
        return _collect_network(read_table(spark, folder, "mlp_weights"))

    users, (items, width), scorer = run_concurrently(
        spark, [load_users, load_items, load_scorer]
    )
    return Model(users, items, scorer, width, settings.get("padding", MISSING))


def save_model(
    model: Model,
    folder: str,
    settings: Mapping[str, Any],
    reports: Mapping[str, DataFrame] | None = None,
) -> str:
    """Publish a model keyed by raw ids, with its settings and reports; return the version path."""
    spark = model.items.sparkSession
    tables = {
        "item_factors": model.items.withColumnRenamed("item", "series_id"),
        **(reports or {}),
    }
    if model.users is not None:
        tables["user_factors"] = model.users.withColumnRenamed("user", "user_id")
    if isinstance(model.scorer, Network):
        tables["mlp_weights"] = _network_to_dataframe(spark, model.scorer)
    with versions.publish(spark, folder) as version_path:
        write_tables(spark, version_path, tables)
        metadata = {**settings, "width": model.width, "padding": model.padding}
        files.write_json(spark, f"{version_path}/settings.json", metadata)
    return version_path


def _collect_network(weights: DataFrame) -> Network:
    """Build a `Network` from its weights table.

    Collecting to the driver is safe because the size depends on the settings, not on the data.
    """
    units = sorted(weights.collect(), key=lambda unit: (unit.layer, unit.unit))
    layers = []
    for _, layer in groupby(units, key=lambda unit: unit.layer):
        rows, biases = zip(*((unit.weights, unit.bias) for unit in layer))
        layers.append((np.array(rows), np.array(biases)))
    return Network.from_layers(layers)


def _network_to_dataframe(spark: SparkSession, network: Network) -> DataFrame:
    units = [
        {
            "layer": layer,
            "unit": unit,
            "bias": np.float32(bias),
            "weights": np.float32(row),
        }
        for layer, (weights, biases) in enumerate(network.layers(), start=1)
        for unit, (row, bias) in enumerate(zip(weights, biases))
    ]
    return create_small_table(spark, units, schemas.get_schema_ddl("mlp_weights"))
