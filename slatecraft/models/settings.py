"""Model variants and their training hyperparameters."""

from dataclasses import dataclass, replace
from enum import StrEnum

ROWS_PER_SHARD = 250_000
# Fixed rather than derived from the cluster size, so training is reproducible across clusters.
MIN_SHARDS = 8


class Variant(StrEnum):
    """Dot-product or MLP scoring, using a user embedding or the mean embedding of their history."""

    MF = "mf"
    MLP = "mlp"
    MF_HISTORY = "mf_history"
    MLP_HISTORY = "mlp_history"

    @property
    def uses_network(self) -> bool:
        return self.startswith("mlp")

    @property
    def uses_history(self) -> bool:
        return self.endswith("history")


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters that, together with the data, fully determine a trained model.

    `vector_rate` and `network_rate` are Adam learning rates. Each hidden layer is half as wide as
    its input. `dropout` applies to those inputs, and `weight_decay` only to the network. Training
    stops after `max_epochs`, or early if validation AUROC does not improve for `patience` epochs.

    Rows are split into at least `min_shards` shards of up to roughly `rows_per_shard` rows each.
    `batch_size` defaults to the square root of the shard's row count. A nonzero `start_user_mean`
    initializes all user embeddings to similar values, so items learn their global popularity first.
    """

    variant: Variant
    max_epochs: int = 5
    patience: int = 10
    width: int = 64
    start_deviation: float = 0.01
    start_user_mean: float = 0.0
    vector_rate: float = 0.01
    network_rate: float = 0.001
    hidden_layers: int = 3
    dropout: float = 0.1
    weight_decay: float = 0.0
    batch_size: int | None = None
    rows_per_shard: int = ROWS_PER_SHARD
    min_shards: int = MIN_SHARDS
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.max_epochs, self.patience, self.width) < 1:
            raise ValueError("max_epochs, patience and width must be at least 1")
        if min(self.sharding) < 1:
            raise ValueError("rows_per_shard and min_shards must be at least 1")
        if self.variant.uses_network and min(self.network_widths) < 1:
            raise ValueError(
                f"width {self.width} is too small for {self.hidden_layers} layers"
            )
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")

    @property
    def sharding(self) -> tuple[int, int]:
        return self.rows_per_shard, self.min_shards

    @property
    def network_widths(self) -> tuple[int, ...]:
        return (
            *(2 * self.width // 2**depth for depth in range(self.hidden_layers + 1)),
            1,
        )


_DEFAULT_SETTINGS = {
    Variant.MF: TrainingSettings(Variant.MF, vector_rate=0.005),
    Variant.MLP: TrainingSettings(Variant.MLP, max_epochs=2),
    Variant.MF_HISTORY: TrainingSettings(Variant.MF_HISTORY),
    Variant.MLP_HISTORY: TrainingSettings(Variant.MLP_HISTORY),
}

# Settings for pairwise training on triples, where `weight_decay` applies to the embeddings.
PAIRWISE_SETTINGS = TrainingSettings(
    Variant.MF,
    max_epochs=3,
    vector_rate=0.01,
    start_deviation=0.05,
    start_user_mean=0.06,
)


def default_settings(variant: str = Variant.MLP, **overrides) -> TrainingSettings:
    """Return a variant's default settings with `overrides` applied. Fails on an unknown variant."""
    return replace(_DEFAULT_SETTINGS[Variant(variant)], **overrides)
