"""The Adam optimiser (Kingma and Ba) with the standard hyperparameters."""

from collections.abc import Sequence

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


class Adam:
    """Updates ``weights`` in place. ``floor`` is epsilon, which damps updates for tiny gradients."""

    def __init__(self, weights: Sequence[np.ndarray], floor: float = 1e-8):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._floor, self._steps = floor, 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one update to each weight array, using ``rate`` as the learning rate."""
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), grad in zip(
            self._states, gradients, strict=True
        ):
            exp_avg += (1 - MEAN_DECAY) * (grad - exp_avg)
            exp_avg_sq += (1 - SQUARE_DECAY) * (grad**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - SQUARE_DECAY**self._steps)) + self._floor
            param -= rate / (1 - MEAN_DECAY**self._steps) * exp_avg / denom
