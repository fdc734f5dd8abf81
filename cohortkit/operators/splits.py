"""Reproducible splits, folds and samples of exact size.

Rows are ordered by a hash digest of their key, so results are independent of row order and
partitioning. ``randomSplit`` and ``sampleBy`` guarantee neither this nor exact sizes.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame

from cohortkit.functions.expressions import (
    quote_identifiers,
    literal,
    aliased_columns,
    quoted,
)
from cohortkit.functions.hashing import DEFAULT_SEED, digest, digest_bucket
from cohortkit.operators.columns import require_columns
from cohortkit.operators.groups import running_totals
from cohortkit.runtime import collect_bounded, get_shuffle_partitions

_DIGEST_DIGITS = 32
_INITIAL_PREFIX_DIGITS = 2
_DIGITS_PER_SCAN = 3
_LISTED_DIGESTS = 20_000
_BUCKETS_PER_PARTITION = 16


def train_test_split(
    rows: DataFrame,
    key: str,
    test: float = 0.2,
    *,
    stratify: str | None = None,
    repeated_keys: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: 'test' for exactly ``ceil(test * n)`` keys and 'train' for the rest.

    ``stratify`` names a column whose class proportions are preserved in both splits. With
    ``repeated_keys``, n counts distinct keys and all rows with the same key get the same split.
    """
    return _assign_splits(rows, key, {"test": test}, stratify, repeated_keys, seed)


def three_way_split(
    rows: DataFrame,
    key: str,
    test: float = 0.2,
    validation: float = 0.25,
    *,
    stratify: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split like ``train_test_split``, also holding out a ``validation`` fraction of the rest."""
    return _assign_splits(
        rows, key, {"test": test, "validation": validation}, stratify, False, seed
    )


def apply_manifest(rows: DataFrame, manifest_df: DataFrame, key: str) -> DataFrame:
    """Left join the recorded ``split`` on ``key``. Keys missing from the manifest get null."""
    return rows.join(manifest_df.select(quoted(key), "split"), key, "left")


def assign_folds(
    rows: DataFrame,
    key: str,
    folds: int = 5,
    *,
    stratify: str | None = None,
    by: Sequence[str] = (),
    output: str = "fold",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each group's rows round-robin to folds ``1..folds``, in digest order.

    With ``stratify``, rows are assigned class by class, so class counts also differ by at most 1.
    """
    ranked_df = shuffled_ranks(rows, key, "fold", {"_rank": "true"}, stratify, by, seed)
    return ranked_df.select(
        "*", *aliased_columns(**{output: f"int(_rank % {folds}) + 1"})
    ).drop("_rank")


def shuffled_ranks(
    rows: DataFrame,
    key: str,
    salt: str,
    among: Mapping[str, str],
    stratify: str | None = None,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add zero-based ranks in digest order for several subsets of rows, using a single shuffle.

    ``among`` maps each new column to a condition. The column counts preceding rows that match it.
    """
    require_columns(rows, [key, *filter(None, [stratify]), *by])
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    bucket_expr = digest_bucket("_digest", num_buckets)
    if stratify:
        bucket_expr = f"struct({quoted(stratify)}, {bucket_expr})"
    flags = {
        f"_flag_{index}": f"if({condition}, 1L, 0L)"
        for index, condition in enumerate(among.values())
    }
    flagged_df = rows.select(
        "*", *aliased_columns(_digest=digest(key, salt, seed), **flags)
    )
    totals_df = running_totals(
        flagged_df.select("*", *aliased_columns(_bucket=bucket_expr)),
        by,
        "_bucket",
        "_digest",
        list(flags),
    )
    rank_exprs = (
        f"{flag}_before AS {quoted(name)}"
        for name, flag in zip(among, flags, strict=True)
    )
    return totals_df.selectExpr(*quote_identifiers(rows.columns), *rank_exprs)


def fold_balance(rows: DataFrame, label: str, fold: str = "fold") -> DataFrame:
    """Return row count, positive count and positive rate per fold, plus a total row (null fold)."""
    positive_count = f"count_if({quoted(label)} = 1)"
    return rows.rollup(quoted(fold)).agg(
        *aliased_columns(
            n="count(*)",
            positives=positive_count,
            positive_share=f"{positive_count} / count(*)",
        )
    )


def sample_rows(
    rows: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows (all, if fewer) without replacement, numbered from 1 in ``position``.

    The sample's maximum digest is found from prefix counts and applied as a filter, so only the
    sampled rows are shuffled, regardless of the number of tasks.
    """
    hashed_df = rows.select("*", *aliased_columns(_digest=digest(key, "sample", seed)))
    if 0 < size < (n := rows.count()):
        digests_df = hashed_df.selectExpr("0L AS stratum", "_digest AS digest")
        max_digest = _find_split_boundaries(digests_df, {"sample": Fraction(size, n)})[
            "sample"
        ][0]
        hashed_df = hashed_df.filter(f"_digest <= '{max_digest}'")
    return (
        hashed_df.orderBy("_digest")
        .limit(size)
        .selectExpr("*", "row_number() OVER (ORDER BY _digest) AS position")
        .drop("_digest")
    )


def class_quotas(sizes: Mapping[Any, int], share: float) -> dict[Any, int]:
    """Allocate ``ceil(share * n)`` rows across classes in proportion to their sizes.

    Running totals are rounded half up in descending class order, so the quotas add up exactly.
    """
    total = sum(sizes.values())
    target_size = math.ceil(Fraction(str(share)) * total)
    quotas, cumulative_size, allocated = {}, 0, 0
    for label in sorted(
        sizes, key=lambda value: (value is not None, value), reverse=True
    ):
        cumulative_size += sizes[label]
        quotas[label] = (2 * target_size * cumulative_size + total) // max(
            2 * total, 1
        ) - allocated
        allocated += quotas[label]
    return quotas


@dataclass(frozen=True)
class _SplitBoundary:
    """A boundary at 1-based ``rank`` among a stratum's ``size`` digests starting with ``prefix``."""

    stratum: Any
    rank: int
    size: int
    prefix: str = ""


def _assign_splits(
    rows: DataFrame,
    key: str,
    fractions: Mapping[str, float],
    stratify: str | None,
    repeated_keys: bool,
    seed: int,
) -> DataFrame:
    """Find each split's boundary digest so rows can be assigned by comparison, with no shuffle."""
    require_columns(rows, [key, *filter(None, [stratify])])
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("The share of a split must lie between 0 and 1")
    stratum = quoted(stratify) if stratify else "0L"
    row_digest = digest(key, "split", seed)
    keys_df = rows.selectExpr(f"{stratum} AS _stratum", quoted(key))
    keys_df = keys_df.distinct() if repeated_keys else keys_df
    max_digests = _find_split_boundaries(
        keys_df.selectExpr("_stratum AS stratum", f"{row_digest} AS digest"), fractions
    )
    split_expr = "'train'"
    for split, class_max_digests in reversed(max_digests.items()):
        when_clauses = " ".join(
            f"WHEN {stratum} <=> {literal(label)} THEN '{max_digest}'"
            for label, max_digest in class_max_digests.items()
        )
        split_expr = (
            f"if({row_digest} <= CASE {when_clauses} END, '{split}', {split_expr})"
        )
    return rows.select("*", *aliased_columns(split=split_expr))


def _find_split_boundaries(
    digests_df: DataFrame, fractions: Mapping[str, float | Fraction]
) -> dict[str, dict[Any, str]]:
    """Return the maximum digest for each split and class.

    Each scan counts longer prefixes of the digests near a boundary. Two scans handle 5 million
    keys, and each additional scan handles 4,096 times as many.
    """
    counts = _count_prefixes(digests_df, _INITIAL_PREFIX_DIGITS)
    sizes: Counter[Any] = Counter()
    for bucket in counts:
        sizes[bucket["stratum"]] += bucket["size"]
    boundaries, allocated = [], Counter()
    for split, fraction in fractions.items():
        allocated += Counter(class_quotas(sizes - allocated, fraction))
        boundaries += [
            (split, _SplitBoundary(label, rank, sizes[label]))
            for label, rank in allocated.items()
        ]

    max_digests: dict[str, dict[Any, str]] = defaultdict(dict)
    while boundaries:
        boundaries = [
            (split, _refine_boundary(boundary, counts))
            for split, boundary in boundaries
        ]
        prefix_length = len(boundaries[0][1].prefix)
        if prefix_length == _DIGEST_DIGITS:
            break
        # Reference the digest only once, because a filter recomputes it for each reference.
        candidates_df = digests_df.filter(
            f"left(digest, {prefix_length}) IN ({', '.join(literal(b.prefix) for _, b in boundaries)})"
        )
        can_collect = (
            max(boundary.size for _, boundary in boundaries) <= _LISTED_DIGESTS
        )
        counts = _count_prefixes(
            candidates_df,
            _DIGEST_DIGITS if can_collect else prefix_length + _DIGITS_PER_SCAN,
        )
    for split, boundary in boundaries:
        max_digests[split][boundary.stratum] = boundary.prefix
    return max_digests


def _count_prefixes(digests_df: DataFrame, prefix_length: int) -> list[dict[str, Any]]:
    if prefix_length == _DIGEST_DIGITS:
        counts_df = digests_df.selectExpr("stratum", "digest AS prefix", "1 AS size")
    else:
        grouped = digests_df.groupBy(
            "stratum", *aliased_columns(prefix=f"left(digest, {prefix_length})")
        )
        counts_df = grouped.agg(*aliased_columns(size="count(*)"))
    buckets = collect_bounded(counts_df, "classes to stratify by")
    return sorted(buckets, key=lambda bucket: bucket["prefix"])


def _refine_boundary(
    boundary: _SplitBoundary, counts: Sequence[Mapping[str, Any]]
) -> _SplitBoundary:
    rank = boundary.rank
    for bucket in counts:
        if bucket["stratum"] == boundary.stratum and bucket["prefix"].startswith(
            boundary.prefix
        ):
            if rank <= bucket["size"]:
                return _SplitBoundary(
                    boundary.stratum, rank, bucket["size"], bucket["prefix"]
                )
            rank -= bucket["size"]
    raise RuntimeError("The table changed while it was being split")
