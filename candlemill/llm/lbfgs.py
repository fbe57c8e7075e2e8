"""An L-BFGS optimizer for smooth multivariate functions, used to fit models on sampled data."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def minimize(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int = 60,
) -> np.ndarray:
    """Minimize a loss starting from ``x``, using L-BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(x)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    scale = 1 / max(np.abs(grad).max(), 1)
    for _ in range(steps):
        direction, alphas = -grad, []
        for x_delta, grad_delta, curvature in reversed(history):
            alphas.append(_dot(x_delta, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for x_delta, grad_delta, curvature in history:
            direction += (
                alphas.pop() - _dot(grad_delta, direction) / curvature
            ) * x_delta
        if -_dot(grad, direction) < 1e-6 * max(loss, 1e-3):
            break
        for _ in range(40):
            new_loss, new_grad = loss_and_grad(x + direction)
            if new_loss <= loss + 1e-4 * _dot(grad, direction):
                break
            direction /= 2
        grad_delta = new_grad - grad
        if (curvature := _dot(direction, grad_delta)) > 0:
            history.append((direction, grad_delta, curvature))
            scale = curvature / _dot(grad_delta, grad_delta)
        x, loss, grad = x + direction, new_loss, new_grad
    return x


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    return np.einsum("i,i", a, b)
