"""Job configuration, grouped by pipeline stage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        value = getattr(settings, name)
        if value is not None and value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class CleaningSettings:
    """Flags for the optional text cleaning steps."""

    decode_escapes: bool = False
    keep_negations: bool = False


@dataclass(frozen=True)
class SplitSettings:
    """Relative sizes of the train, validation and test splits. The weights are normalized to sum to one."""

    weights: Sequence[float] = (0.025, 0.0025, 0.005)
    seed: int = 427471138

    def __post_init__(self) -> None:
        if len(self.weights) != 3 or min(self.weights) < 0 or sum(self.weights) <= 0:
            raise ValueError(
                f"weights must be three numbers, none negative and not all zero, not {self.weights}"
            )


@dataclass(frozen=True)
class Word2VecSettings:
    """Word2Vec training hyperparameters.

    Training runs ``passes`` epochs regardless of corpus size and draws ``negatives`` negative samples per token. Each
    epoch is split into at least ``min_shards`` shards of up to roughly ``shard_tokens`` tokens. With more than
    ``max_shards`` shards, an epoch runs in several rounds, with a merge after each. The vectors depend only on these
    settings and the reviews, not on the cluster.

    ``max_drift`` applies when fine-tuning a saved model: if set, no vector moves by more than that fraction of its
    norm.
    """

    min_count: int = 5
    window: int = 15
    size: int = 300
    passes: int = 3
    negatives: int = 5
    subsample: float = 0.001
    learning_rate: float = 0.05
    min_shards: int = 8
    max_shards: int = 1024
    shard_tokens: int = 2_000_000
    max_drift: float | None = None
    seed: int = 1

    def __post_init__(self) -> None:
        _require_positive(
            self, *(field.name for field in fields(self) if field.name != "seed")
        )


# A smaller vocabulary and a narrower context window, which groups words by usage more than by topic.
NARROW_WINDOW_SETTINGS = Word2VecSettings(min_count=15, window=4)


@dataclass(frozen=True)
class SampleSettings:
    """Sampling of the network input: a ``fraction`` of each split, truncated to ``width_fraction`` of the longest review."""

    fraction: float = 0.2
    seed: int = 42
    balance_seed: int = 0
    width_fraction: float = 0.25

    def __post_init__(self) -> None:
        _require_positive(self, "fraction", "width_fraction")


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters of the rating network.

    ``units`` defaults to a quarter of the vector size, and ``hidden_units`` adds a tanh layer before the output.
    With ``skip_padding`` the network stops at a review's last token and maps out-of-vocabulary tokens to zero vectors;
    without it, both padding and out-of-vocabulary tokens map to word index 0.

    Up to ``shards`` tasks each train on ``local_batches`` mini-batches, and their weights are then averaged. The
    weights depend only on these settings and the reviews, not on the cluster. The learning rate starts at
    ``learning_rate`` and is halved after every epoch in which the loss increased.
    """

    epochs: int = 15
    batch_size: int = 256
    learning_rate: float = 0.1
    shards: int = 64
    local_batches: int = 4
    dropout: float = 0.5
    units: int | None = None
    hidden_units: int = 0
    skip_padding: bool = True
    seed: int = 0

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "epochs",
            "batch_size",
            "learning_rate",
            "shards",
            "local_batches",
            "units",
        )
        if not 0 <= self.dropout < 1:
            raise ValueError(
                f"dropout must be at least 0 and below 1, not {self.dropout}"
            )


@dataclass(frozen=True)
class Settings:
    """Settings for all pipeline stages."""

    cleaning: CleaningSettings = CleaningSettings()
    split: SplitSettings = SplitSettings()
    word2vec: Word2VecSettings = Word2VecSettings()
    sample: SampleSettings = SampleSettings()
    network: NetworkSettings = NetworkSettings()

    @classmethod
    def from_dict(cls, config: Mapping[str, Mapping[str, Any]]) -> "Settings":
        """Build settings from a nested mapping such as ``{"word2vec": {"window": 4}}``. Omitted keys use defaults."""
        section_types = {field.name: field.type for field in fields(cls)}
        valid_keys = {
            f"{section}.{field.name}"
            for section, section_cls in section_types.items()
            for field in fields(section_cls)
        }
        provided_keys = {
            f"{section}.{name}" for section, values in config.items() for name in values
        }
        if provided_keys - valid_keys:
            raise ValueError(
                f"unknown settings: {', '.join(sorted(provided_keys - valid_keys))}"
            )
        return cls(
            **{
                section: section_cls(**config.get(section, {}))
                for section, section_cls in section_types.items()
            }
        )
