"""Deterministic sampling, holdout splits and cross-validation folds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.hashing import seeded_hash32, seeded_digest, hash_uniform
from sluicebox.functions.numeric import to_exact_fraction
from sluicebox.operators.ranking import add_row_numbers
from sluicebox.storage import cached

# Each counting pass extends the digest prefix by this many hex digits, so it returns at most 4,096 counts.
_DIGITS_PER_PASS = 3
_DIGEST_DIGITS = 32
# The cutoff key is found by sorting once its bucket holds at most this many keys.
SORTED_KEY_LIMIT = 100_000


def exact_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Return the rows for exactly `fraction` of the distinct keys (rounded half to even), smallest digests first.

    The cutoff key is found by counting digests by prefix, which reduces sampling to a filter.
    The full table is never sorted.
    """
    sort_key = F.struct(
        seeded_digest([key], seed).alias("digest"), F.col(key).alias("key")
    )
    with cached(
        df.select(key).distinct().select(sort_key.alias("ranked")).select("ranked.*")
    ) as keys:
        bucket_counts = _count_by_prefix(keys, "")
        cutoff_rank = round(
            to_exact_fraction(fraction) * sum(count for _, count in bucket_counts)
        )
        if cutoff_rank == 0:
            return df.limit(0)
        prefix, bucket_size, cutoff_rank = _find_bucket(cutoff_rank, bucket_counts)
        while bucket_size > SORTED_KEY_LIMIT and len(prefix) < _DIGEST_DIGITS:
            prefix, bucket_size, cutoff_rank = _find_bucket(
                cutoff_rank, _count_by_prefix(keys, prefix)
            )
        boundary_keys = (
            keys.filter(F.col("digest").startswith(prefix))
            .orderBy("digest", "key")
            .limit(cutoff_rank)
        )
        cutoff = boundary_keys.agg(F.max(F.struct("digest", "key"))).first()[0]
    return df.filter(
        sort_key <= F.struct(F.lit(cutoff.digest), F.lit(cutoff.key)).cast(keys.schema)
    )


def _count_by_prefix(keys: DataFrame, prefix: str) -> list[tuple[str, int]]:
    """Bucket the digests starting with `prefix` by their next digits and return the counts in prefix order."""
    extended_prefix = F.substring("digest", 1, len(prefix) + _DIGITS_PER_PASS)
    return sorted(
        keys.filter(F.col("digest").startswith(prefix))
        .groupBy(extended_prefix)
        .count()
        .collect()
    )


def _find_bucket(
    rank: int, bucket_counts: list[tuple[str, int]]
) -> tuple[str, int, int]:
    """Return the prefix and size of the bucket containing the key at `rank`, and the key's rank within it."""
    for prefix, bucket_size in bucket_counts:
        if rank <= bucket_size:
            return prefix, bucket_size, rank
        rank -= bucket_size
    raise RuntimeError("the input changed while it was being sampled")


def threshold_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Return the rows for roughly `fraction` of the keys. The filter is stateless, so it also works on streams."""
    exact_fraction = to_exact_fraction(fraction)
    if exact_fraction == 1:
        return df
    return df.filter(
        seeded_digest([key], seed) < f"{int(exact_fraction * 16**_DIGEST_DIGITS):032x}"
    )


def mark_holdout(
    df: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    seed: int,
    fraction: float | None = None,
) -> DataFrame:
    """Add `is_test`, which is true for about one in `num_buckets` rows and does not depend on other rows.

    An explicit `fraction` selects whole hash buckets plus part of the next, so a larger holdout is a
    superset of a smaller one.
    """
    key_hash = seeded_hash32(keys, seed)
    threshold = (
        2**32
        if fraction is None
        else math.ceil(to_exact_fraction(fraction) * num_buckets * 2**32)
    )
    return df.withColumn(
        "is_test", key_hash % num_buckets * 2**32 + key_hash < threshold
    )


def assign_folds(
    df: DataFrame,
    keys: Sequence[str],
    num_folds: int,
    seed: int,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based `fold` column. Fold sizes differ by at most one, overall and within each stratum."""
    numbered_df = add_row_numbers(
        df, [*strata, hash_uniform(keys, seed), *keys], "fold"
    )
    return numbered_df.withColumn(
        "fold", F.expr(f"CAST((fold - 1) % {num_folds:d} AS INT)")
    )
