"""Early stopping."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple


class BestCheckpoint(NamedTuple):
    """The best model seen during training, with its validation loss and epoch counters."""

    model: Any
    val_mse: float
    best_epoch: int
    epochs_run: int


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``patience`` consecutive epochs that do not improve the best loss by more than ``min_gain``."""

    patience: int
    max_epochs: int = 80
    min_gain: float = 0.0

    def best_of(
        self,
        epoch_models: Iterable,
        loss_fn: Callable[[Any], float],
        initial_model: Any = None,
    ) -> BestCheckpoint:
        """Evaluate each epoch's model until stopping, and return the best. ``initial_model`` counts as epoch 0."""
        best = (
            None
            if initial_model is None
            else BestCheckpoint(initial_model, loss_fn(initial_model), 0, 0)
        )
        for model in islice(epoch_models, self.max_epochs):
            if self.is_due(best := self.after_epoch(best, model, loss_fn(model))):
                break
        return best

    def after_epoch(
        self, best: BestCheckpoint | None, model: Any, val_loss: float
    ) -> BestCheckpoint:
        """Return the best checkpoint, updated with one more epoch's model and validation loss."""
        epoch = 1 if best is None else best.epochs_run + 1
        if best is None or best.val_mse - val_loss > self.min_gain:
            return BestCheckpoint(model, val_loss, epoch, epoch)
        return best._replace(epochs_run=epoch)

    def is_due(self, best: BestCheckpoint) -> bool:
        """Return whether training should stop because ``patience`` or ``max_epochs`` has been reached."""
        return best.epochs_run >= min(best.best_epoch + self.patience, self.max_epochs)
