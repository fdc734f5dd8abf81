"""Pseudorandom values derived from row keys, deterministic across task retries and reruns."""

import numpy as np

from cohortkit.functions.expressions import literal, quoted

DEFAULT_SEED = 42


def digest(key: str, namespace: str, seed: int = DEFAULT_SEED) -> str:
    """Return the MD5 hex of ``seed:namespace:key``, a random sort key other tools can reproduce.

    Each namespace gives an independent ordering, so folds are not correlated with the split.
    """
    return f"md5(concat({literal(f'{seed}:{namespace}:')}, string({quoted(key)})))"


def digest_bucket(digest_column: str, num_buckets: int) -> str:
    """Assign digests to equal-width buckets, numbered in digest order."""
    return f"shiftright(bigint(conv(left({digest_column}, 8), 16, 10)) * {num_buckets}, 32)"


def key_hash(key: str, namespace: str, seed: int = DEFAULT_SEED) -> str:
    """Return a fast 64-bit hash of the key, for sampling that only Spark needs to reproduce."""
    return f"xxhash64({literal(f'{seed}:{namespace}')}, {quoted(key)})"


def uniform(hash_expr: str) -> str:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}D)"


def random_words(seeds: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` 64-bit SplitMix64 outputs (Steele et al. 2014), one row per seed."""
    increments = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    words = seeds.astype(np.uint64)[:, None] + increments
    words ^= words >> np.uint64(30)
    words *= np.uint64(0xBF58476D1CE4E5B9)
    words ^= words >> np.uint64(27)
    words *= np.uint64(0x94D049BB133111EB)
    words ^= words >> np.uint64(31)
    return words
