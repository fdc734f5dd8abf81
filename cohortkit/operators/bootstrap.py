"""The Poisson bootstrap (Hanley and MacGibbon 2006): resampling without a shuffle.

Each row gets a Poisson(1) weight per replicate, derived from a hash of its key. Replicate sizes
therefore have mean n and standard deviation sqrt(n), and do not depend on partitioning.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.expressions import number, quoted
from cohortkit.functions.hashing import DEFAULT_SEED, key_hash, random_words
from cohortkit.operators.blocks import reduce_rows
from cohortkit.operators.columns import require_columns
from cohortkit.runtime import records_to_dataframe

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_CHUNK_ROWS = 64


def bootstrap_weights(
    df: DataFrame, key: str, num_replicates: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each row once per ``replicate`` that samples it, with its draw count as ``weight``.

    Aggregate the result by replicate instead of storing it, so that partial aggregation reduces it
    before any shuffle.
    """

    @F.arrow_udf("array<int>")
    def draw_weights_udf(seeds: pa.Array) -> pa.Array:
        weights = _draw_weights(
            seeds.to_numpy(), num_replicates, _build_poisson_lookup()
        )
        offsets = np.arange(len(seeds) + 1, dtype=np.int32) * num_replicates
        return pa.ListArray.from_arrays(offsets, weights.ravel().astype(np.int32))

    exploded_weights = F.posexplode_outer(
        draw_weights_udf(F.expr(_row_seed_expr(key, seed)))
    ).alias("replicate", "weight")
    return (
        df.select("*", exploded_weights)
        .withColumn("replicate", F.col("replicate") + 1)
        .filter("weight > 0")
    )


def bootstrap_means(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    num_replicates: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute ``draws``, ``distinct_rows`` and the mean of each column per ``replicate``.

    Each task multiplies a weight matrix by its values, which avoids exploding rows by replicate.
    """
    require_columns(df, [key, *columns])

    def compute_weighted_sums(block: np.ndarray) -> np.ndarray:
        present = ~np.isnan(block[:, 1:])
        terms = np.column_stack(
            [np.ones(len(block)), present, np.where(present, block[:, 1:], 0)]
        )
        sums = np.zeros((1 + terms.shape[1], num_replicates))
        poisson_lookup = _build_poisson_lookup()
        for start in range(0, len(block), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            weights = _draw_weights(block[chunk, 0], num_replicates, poisson_lookup)
            sums[0] += (weights > 0).sum(axis=0, dtype=np.uint8)
            sums[1:] += terms[chunk].T @ weights.astype(float)
        return sums

    sums = reduce_rows(
        df, [_row_seed_expr(key, seed), *map(number, columns)], compute_weighted_sums
    )
    records = [
        {
            "replicate": replicate,
            "draws": int(draws),
            "distinct_rows": int(distinct_rows),
        }
        | {
            name: total / count if count else None
            for name, count, total in zip(
                columns, *np.split(np.array(column_stats), 2), strict=True
            )
        }
        for replicate, (distinct_rows, draws, *column_stats) in enumerate(
            sums.T, start=1
        )
    ]
    mean_fields = "".join(f", {quoted(name)} double" for name in columns)
    schema = f"replicate int, draws bigint, distinct_rows bigint{mean_fields}"
    return records_to_dataframe(df.sparkSession, records, schema)


def _row_seed_expr(key: str, seed: int) -> str:
    return f"shiftrightunsigned({key_hash(key, 'bootstrap', seed)}, 11)"


def _draw_weights(
    seeds: np.ndarray, num_replicates: int, poisson_lookup: np.ndarray
) -> np.ndarray:
    """Draw a Poisson(1) weight for each row and replicate."""
    words = random_words(seeds, math.ceil(num_replicates / 4))
    return poisson_lookup.take(words.view(np.uint16)[:, :num_replicates])


def _build_poisson_lookup() -> np.ndarray:
    """Build a 16-bit Poisson(1) inverse CDF lookup table, rounded so that its mean is exactly 1."""
    size = 1 << 16
    tail_counts = np.rint((1 - _POISSON_CDF) * size).astype(int)
    tail_counts[1] += size - tail_counts.sum()
    counts = -np.diff(tail_counts, prepend=size)
    return np.repeat(np.arange(len(counts), dtype=np.uint8), counts)
