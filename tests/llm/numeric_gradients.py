from collections.abc import Callable

import numpy as np
import pytest


def assert_gradients_match(
    weights: dict, gradients: dict, loss_fn: Callable[[dict], float]
) -> None:
    """Check each gradient against a central finite difference along a random direction."""
    rng = np.random.default_rng(0)
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        loss_delta = loss_fn(weights | {name: values + step}) - loss_fn(
            weights | {name: values - step}
        )
        assert loss_delta == pytest.approx(
            2 * (gradients[name] * step).sum(), rel=1e-3
        ), name
