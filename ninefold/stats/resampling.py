"""Distributed bootstrap resampling. Runs on executors one block at a time, so no task needs all units."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

UNITS_PER_BLOCK = 1024

# Sufficient statistics for a correlation, each mapped to the SQL term that it sums.
MOMENTS = {"n": "1D", "x": "x", "y": "y", "xx": "x * x", "yy": "y * y", "xy": "x * y"}


def resample_block(block: pa.Table, num_resamples: int, seed: int) -> pa.Table:
    """Return one block's partial sums of `MOMENTS` for each resample.

    ``block`` holds a consecutive range of 1-based ``position`` values out of a ``year``'s ``group_size`` units.
    """
    block = block.sort_by("position")
    year, num_units, first_position = (
        block[column][0].as_py() for column in ("year", "group_size", "position")
    )
    block_index = (first_position - 1) // UNITS_PER_BLOCK
    draws = count_block_draws(block_index, num_units, num_resamples, [seed, abs(year)])
    sampled_indices = np.random.default_rng([seed, abs(year), block_index]).integers(
        block.num_rows, size=draws.sum()
    )
    flat_indices = (
        np.repeat(np.arange(num_resamples) * block.num_rows, draws) + sampled_indices
    )
    weights = (
        np.bincount(flat_indices, minlength=num_resamples * block.num_rows)
        .reshape(num_resamples, -1)
        .astype(float)
    )
    sums = {moment: weights @ block[moment].to_numpy() for moment in MOMENTS}
    return pa.table(
        {
            "year": np.full(num_resamples, year, np.int32),
            "resample": np.arange(num_resamples),
            **sums,
        }
    )


def count_block_draws(
    block_index: int, num_units: int, num_resamples: int, seed: list[int]
) -> np.ndarray:
    """Return how many of each resample's ``num_units`` draws fall in the given block.

    The block range is repeatedly halved with a binomial split of the draws. Each split is seeded by
    its range, so all tasks compute the same split and the block counts sum to exactly ``num_units``.
    """
    draws = np.full(num_resamples, num_units)
    low = 0
    high = -(-num_units // UNITS_PER_BLOCK)
    while high - low > 1:
        middle = (low + high) // 2
        lower_fraction = (
            (middle - low)
            * UNITS_PER_BLOCK
            / (min(high * UNITS_PER_BLOCK, num_units) - low * UNITS_PER_BLOCK)
        )
        lower_draws = np.random.default_rng([*seed, low, high]).binomial(
            draws, lower_fraction
        )
        draws, low, high = (
            (lower_draws, low, middle)
            if block_index < middle
            else (draws - lower_draws, middle, high)
        )
    return draws
