"""Training run settings."""

import math
from dataclasses import dataclass

from commentmill.functions.scores import FLAG_THRESHOLD
from commentmill.model.head import FIRST_LAYER, SECOND_LAYER
from commentmill.operators.batches import BATCH_SIZE
from commentmill.operators.splits import VAL_FRACTION


@dataclass(frozen=True, kw_only=True)
class TrainingSettings:
    """Hyperparameters that, together with the data and initial weights, fully determine a training run.

    Gradients are accumulated over ``batches_per_update`` consecutive mini-batches, or fewer if an epoch would
    otherwise have fewer than ``min_updates`` updates. One update per mini-batch is the most sample-efficient, but
    updates run sequentially, so increase ``batches_per_update`` for more parallelism when training data is plentiful.
    """

    epochs: int = 1
    lr_linear1: float = 5e-4
    lr_linear2: float = 1e-5
    threshold: float = FLAG_THRESHOLD
    dropout: float = 0.3
    batch_size: int = BATCH_SIZE
    val_share: float = VAL_FRACTION
    seed: int = 0
    batches_per_update: int = 1
    min_updates: int = 10

    def __post_init__(self) -> None:
        if (
            min(self.epochs, self.batch_size, self.batches_per_update, self.min_updates)
            < 1
        ):
            raise ValueError("epochs, batch and update counts must be positive")
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")

    @property
    def rates(self) -> dict[str, float]:
        """The learning rate for each tensor in the head."""
        return {
            **dict.fromkeys(FIRST_LAYER, self.lr_linear1),
            **dict.fromkeys(SECOND_LAYER, self.lr_linear2),
        }

    def updates_for(self, n_batches: int) -> int:
        """Return the number of optimizer updates in an epoch of ``n_batches`` mini-batches."""
        target_updates = max(
            self.min_updates, math.ceil(n_batches / self.batches_per_update)
        )
        return min(target_updates, n_batches)
