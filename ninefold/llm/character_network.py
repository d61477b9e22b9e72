"""A small character-level CNN over a value and its left and right context.

Characters pass through an embedding, a convolution and a ReLU. Each filter is max- and mean-pooled over
three zones: the left context, the value and the right context. The pooled features and the value's length
feed one hidden layer. Values may have any length: a batch is concatenated into one sequence with zone offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ninefold.llm.fitting import Adam, sigmoid

_ALPHABET = 128
_EMBEDDING = 8
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 24
_ZONES = 3
_POSITIONS_PER_CHUNK = 1 << 16
_BATCH_SIZE = 64
_MIN_STEPS = 125


class Finding(NamedTuple):
    before: str
    value: str
    after: str


class CharacterNetwork:
    """Binary classifier that predicts the log odds that a `Finding` is a secret."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        self.embedding = self._layer(_ALPHABET, _EMBEDDING)
        # Initialize with character classes so the model can learn to detect random strings from few examples.
        for column, predicate in enumerate(
            (str.islower, str.isupper, str.isdigit, str.isspace)
        ):
            self.embedding[:, column] += [
                predicate(chr(code)) for code in range(_ALPHABET)
            ]
        self.filters = self._layer(_WIDTH * _EMBEDDING, _FILTERS)
        self.filter_bias = np.zeros(_FILTERS, np.float32)
        self.hidden = self._layer(2 * _ZONES * _FILTERS + 1, _HIDDEN)
        self.hidden_bias = np.zeros(_HIDDEN, np.float32)
        self.output = self._layer(_HIDDEN, 1)
        self.output_bias = np.zeros(1, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        layers = [
            self.filters,
            self.filter_bias,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]
        return [self.embedding, *layers]

    def log_odds(self, findings: Sequence[Finding]) -> np.ndarray:
        """Score the findings in chunks, so memory stays bounded regardless of their number and length."""
        scores = [np.zeros(0)]
        for batch_start in range(0, len(findings), 16 * _BATCH_SIZE):
            windows, zone_offsets = _encode_findings(
                findings[batch_start : batch_start + 16 * _BATCH_SIZE]
            )
            maxima, sums = np.zeros(
                (2, len(zone_offsets) - 1, _FILTERS), self.filters.dtype
            )
            for chunk, zones, starts in _iter_chunks(zone_offsets):
                activations = self._convolve(windows[chunk])[1]
                maxima[zones] = np.maximum(
                    maxima[zones], np.maximum.reduceat(activations, starts)
                )
                sums[zones] += np.add.reduceat(activations, starts)
            scores.append(self._head(maxima, sums, np.diff(zone_offsets))[2])
        return np.concatenate(scores)

    def train(
        self,
        findings: Sequence[Finding],
        labels: np.ndarray,
        initial_lr: float,
        final_lr: float,
    ) -> None:
        """Train on all findings with linear learning rate decay, running multiple epochs on small datasets."""
        num_samples = max(len(findings), _MIN_STEPS * _BATCH_SIZE)
        epochs = [
            self._random.permutation(len(findings))
            for _ in range(0, num_samples, len(findings))
        ]
        batches = np.array_split(
            np.concatenate(epochs)[:num_samples], num_samples // _BATCH_SIZE
        )
        optimizer = Adam(self.weights)
        for batch, lr in zip(
            batches, np.linspace(initial_lr, final_lr, len(batches), endpoint=False)
        ):
            optimizer.step(
                self.gradients([findings[i] for i in batch], labels[batch]), float(lr)
            )

    def load(self, flat_weights: np.ndarray) -> None:
        """Overwrite `weights` in place from one flat array that holds them concatenated in order."""
        for weight, values in zip(
            self.weights,
            np.split(flat_weights, np.cumsum([weight.size for weight in self.weights])),
        ):
            weight[...] = values.reshape(weight.shape)

    def gradients(
        self, findings: Sequence[Finding], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in `weights`."""
        windows, zone_offsets = _encode_findings(findings)
        starts = zone_offsets[:-1]
        sizes = np.diff(zone_offsets)
        inputs, activations = self._convolve(windows)
        maxima = np.maximum.reduceat(activations, starts)
        pooled, hidden, log_odds = self._head(
            maxima, np.add.reduceat(activations, starts), sizes
        )

        grad_output = ((sigmoid(log_odds) - labels) / len(labels)).astype(hidden.dtype)[
            :, None
        ]
        grad_hidden = grad_output @ self.output.T * (hidden > 0)
        grad_max, grad_mean = np.split(
            (grad_hidden @ self.hidden[:-1].T).reshape(len(sizes), -1), 2, axis=1
        )
        is_max = activations == maxima.repeat(sizes, axis=0)
        grad_max /= np.add.reduceat(is_max, starts, dtype=activations.dtype)
        grad_mean /= sizes[:, None]
        grad_conv = (
            is_max * grad_max.repeat(sizes, axis=0) + grad_mean.repeat(sizes, axis=0)
        ) * (activations > 0)
        grad_inputs = (grad_conv @ self.filters.T).reshape(-1, _EMBEDDING)
        grad_embedding = np.stack(
            [
                np.bincount(windows.ravel(), column, _ALPHABET)
                for column in grad_inputs.T
            ],
            axis=1,
        )
        layers = ((inputs, grad_conv), (pooled, grad_hidden), (hidden, grad_output))
        return [
            grad_embedding,
            *(grad for x, delta in layers for grad in (x.T @ delta, delta.sum(axis=0))),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return inputs, np.maximum(inputs @ self.filters + self.filter_bias, 0)

    def _head(
        self, maxima: np.ndarray, sums: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        zone_features = np.hstack([maxima, sums / sizes[:, None]]).reshape(
            len(sizes) // _ZONES, -1
        )
        pooled = np.column_stack(
            [zone_features, np.tanh(sizes[1::_ZONES] / 32)]
        ).astype(maxima.dtype)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return pooled, hidden, (hidden @ self.output + self.output_bias).ravel()

    def _layer(self, fan_in: int, fan_out: int) -> np.ndarray:
        return self._random.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(
            np.float32
        )


def _encode_findings(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return the character window centered on each position, and the offsets of all zones.

    Padding keeps windows from spanning two findings. A sentinel terminates the value so that no zone is empty.
    """
    padding = "\0" * (_WIDTH // 2)
    zones = [
        zone
        for before, value, after in findings
        for zone in (padding + before, value + "\1", after + padding)
    ]
    codes = np.frombuffer(
        "".join([padding, *zones, padding]).encode("ascii", "replace"), np.uint8
    )
    return np.lib.stride_tricks.sliding_window_view(codes, _WIDTH), np.cumsum(
        [0, *map(len, zones)]
    )


def _iter_chunks(zone_offsets: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield bounded chunks of positions, each with the zones it overlaps and their start offsets within the chunk."""
    for start, end in pairwise(
        [*range(0, zone_offsets[-1], _POSITIONS_PER_CHUNK), zone_offsets[-1]]
    ):
        zones = slice(
            np.searchsorted(zone_offsets, start, side="right") - 1,
            np.searchsorted(zone_offsets, end),
        )
        yield slice(start, end), zones, np.maximum(zone_offsets[zones] - start, 0)
