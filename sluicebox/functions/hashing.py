"""Repeatable randomness.

Every random choice in the library is a hash of a row's identity and a seed. A retried task, another
partitioning or a rerun therefore makes the same choice.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.functions.naming import quoted

_MAX_POISSON_INVERSION_MEAN = 50


def seeded_digest(keys: Sequence[str], seed: int) -> Column:
    """MD5 hex digest of the keys and the seed joined by colons, which any other tool can reproduce."""
    texts = ", ".join(f"CAST({quoted(key)} AS STRING)" for key in keys)
    return F.expr(f"md5(concat_ws(':', {texts}, '{seed:d}'))")


def seeded_hash32(keys: Sequence[str], seed: int) -> Column:
    """The first eight digits of `seeded_digest` as a number below 2**32."""
    return F.conv(F.substring(seeded_digest(keys, seed), 1, 8), 16, 10).cast("bigint")


def in_hash_sample(parts: int, keys: Sequence[str], seed: int) -> Column:
    """True for about one key in `parts`: those whose first eight digest digits are divisible by it."""
    return seeded_hash32(keys, seed) % parts == 0


def hash_uniform(keys: Sequence[str], seed: int) -> Column:
    """A number in (0, 1) per key, cheaper than a digest."""
    return F.expr(
        f"(shiftrightunsigned(xxhash64({seed:d}, {_join_quoted_names(keys)}), 12) + 0.5D) / {2**52}"
    )


def assign_block(keys: Sequence[str], blocks: int) -> Column:
    """Deal the keys evenly into blocks numbered from 0."""
    return F.expr(
        f"CAST(pmod(xxhash64({_join_quoted_names(keys)}), {blocks:d}) AS INT)"
    )


def _join_quoted_names(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))


def mix_hash64(keys: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """64 well-mixed bits for each key and salt, broadcast against each other."""
    # The increment, multipliers and shifts of the SplitMix64 generator (Steele, Lea and Flood, 2014).
    steps = (np.atleast_1d(salts).astype(np.uint64) + np.uint64(1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = np.atleast_1d(keys).astype(np.uint64) + steps
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Turn mixed bits into numbers in (0, 1)."""
    return ((bits >> np.uint64(12)).view(np.int64) + 0.5) / 2.0**52


def bits_to_poisson(bits: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Turn mixed bits into Poisson counts: by inversion for small means, and as normal ones for the rest."""
    means = np.broadcast_to(means, bits.shape).ravel()
    left = bits_to_uniform(bits).ravel()
    draws = np.zeros(bits.size, np.int64)
    large = np.flatnonzero(means > _MAX_POISSON_INVERSION_MEAN)
    normal = np.sqrt(-2 * np.log(left[large])) * np.cos(
        2 * np.pi * bits_to_uniform(mix_hash64(bits.ravel()[large], 0))
    )
    chance = np.exp(-means)
    chance[large] = 1
    rising = np.flatnonzero(left > chance)
    left = left[rising] - chance[rising]
    chance = chance[rising]
    count = 0
    while len(rising):
        count += 1
        draws[rising] = count
        chance = chance * means[rising] / count
        beyond = np.flatnonzero((left > chance) & (chance > 0))
        rising = rising[beyond]
        left = left[beyond] - chance[beyond]
        chance = chance[beyond]
    draws[large] = np.maximum(np.rint(means[large] + np.sqrt(means[large]) * normal), 0)
    return draws.reshape(bits.shape)
