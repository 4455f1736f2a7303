"""Deterministic per-key random numbers that do not depend on how the keys are partitioned."""

from dataclasses import dataclass

import numpy as np

from tallywise.functions.arrays import splitmix64

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Draws:
    """One random draw per 64-bit state. Repeated calls return the same values; `branch` derives independent streams."""

    states: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "Draws":
        return Draws(self.states[indices])

    def branch(self, *stream_ids: int) -> "Draws":
        states = self.states.astype(np.uint64, copy=False)
        for stream_id in stream_ids:
            states = splitmix64(
                states + np.uint64((stream_id + 1) * _GOLDEN_GAMMA % 2**64)
            )
        return Draws(states)

    def uniform(self) -> np.ndarray:
        """Sample uniformly from the open interval (0, 1)."""
        return ((self.states >> 12).view(np.int64) + 0.5) / 2**52

    def normal(self) -> np.ndarray:
        return np.sqrt(-2 * np.log(self.branch(0).uniform())) * np.cos(
            2 * np.pi * self.branch(1).uniform()
        )

    def gamma(self, shapes: np.ndarray) -> np.ndarray:
        """Sample gamma variates by rejection from a cubed normal (Marsaglia and Tsang 2000). A shape of 0 returns 0."""
        samples = np.zeros(len(shapes))
        pending = np.flatnonzero(shapes > 0)
        attempt = 0
        while len(pending):
            draws = self[pending].branch(attempt)
            shifted_shape = shapes[pending] + 2 / 3
            normal = draws.branch(0).normal()
            cube = np.maximum(1 + normal / np.sqrt(9 * shifted_shape), 1e-100) ** 3
            accepted = np.log(
                draws.branch(1).uniform()
            ) < normal**2 / 2 + shifted_shape * (1 - cube + np.log(cube))
            # The variate is drawn from Gamma(shape + 1); multiplying by U ** (1 / shape) converts it to Gamma(shape).
            samples[pending] = (
                shifted_shape
                * cube
                * draws.branch(2).uniform() ** (1 / shapes[pending])
            )
            pending, attempt = pending[~accepted], attempt + 1
        return samples
