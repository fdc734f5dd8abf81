"""K-means with restarts, for several k at once.

MLlib runs one initialisation at a time, so a sweep of nine k with ten restarts each would scan the
table a few thousand times. Here one pass updates the centres of all runs, and a sweep takes a few
dozen scans.
"""

import functools
import itertools
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame

from cohortkit.functions.expressions import (
    quote_identifiers,
    array,
    balanced_sum,
    literal,
    codegen_split_constant,
)
from cohortkit.functions.hashing import DEFAULT_SEED, key_hash, random_words
from cohortkit.models.features import FeatureEncoder
from cohortkit.models.linear import with_scaled_features
from cohortkit.operators.blocks import RowBlocks, cached_blocks, reduce_rows

Init = Literal["spread", "random"]

RESTARTS = 10
MAX_PASSES = 300
# A run has converged when updating its centres would reduce the inertia by less than this fraction.
TOLERANCE = 1e-4

_ROUNDING_NOISE = 1e-20
_CANDIDATES_PER_CENTRE = 8
_MAX_SUMMARY_STEPS = 1_000
_BATCHES_PER_PASS = 8
_CONVERGENCE_BATCHES = 3


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with each cluster's point count, inertia and coordinate sums."""

    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    sums: np.ndarray

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    def moved(self, prior_sizes: np.ndarray | float = 0) -> np.ndarray:
        """Return the updated cluster means, counting each current centre as ``prior_sizes`` points."""
        residual_sums = self.sums - self.sizes[:, None] * self.centres
        return (
            self.centres
            + residual_sums / np.maximum(self.sizes + prior_sizes, 1)[:, None]
        )

    def has_converged(self, prior_sizes: np.ndarray | float = 0) -> bool:
        improvement = self.sizes @ ((self.moved(prior_sizes) - self.centres) ** 2).sum(
            axis=1
        )
        return (
            improvement <= TOLERANCE * self.inertia + _ROUNDING_NOISE * self.sizes.sum()
        )


@dataclass(frozen=True)
class KMeansModel:
    encoder: FeatureEncoder
    centres: Sequence[Sequence[float]]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` (lowest index on ties) and ``squared_distance`` to raw rows."""
        scaled_df, feature_cols = with_scaled_features(rows, self.encoder)
        distances = []
        input_cols = quote_identifiers(rows.columns)
        for centre in self.centres:
            diffs = [
                f"({col} - {literal(coord)})"
                for col, coord in zip(feature_cols, centre, strict=True)
            ]
            squared_distance = balanced_sum([f"{diff} * {diff}" for diff in diffs])
            distances.append(
                f"{codegen_split_constant(0.0, feature_cols[0])} + {squared_distance}"
            )
        return scaled_df.selectExpr(
            *input_cols, f"{array(distances)} AS _distances"
        ).selectExpr(
            *input_cols,
            "int(array_position(_distances, array_min(_distances))) - 1 AS cluster",
            "array_min(_distances) AS squared_distance",
        )


@dataclass(frozen=True)
class Points:
    """Cached, z-scored points with no missing values. A block's last column holds per-row seeds."""

    rows: DataFrame
    blocks: RowBlocks

    @functools.cached_property
    def size(self) -> int:
        return self.blocks.count()

    def pooled_moments(self) -> dict[str, float]:
        """Compute the count, mean and population standard deviation of all coordinates in one pass."""

        def power_sums(block: np.ndarray) -> np.ndarray:
            return np.array([np.sum(block[:, :-1] ** power) for power in range(3)])

        sums = self.blocks.total(power_sums)
        _, mean, mean_square = (sums / max(sums[0], 1)).tolist()
        return {
            "n_cells": int(sums[0]),
            "mean": mean,
            "std": max(mean_square - mean**2, 0) ** 0.5,
        }

    def measure(self, runs: Sequence[np.ndarray]) -> list[Clustering]:
        """Assign all points to each run's centres, in one pass."""
        return _build_clusterings(
            runs, self.blocks.total(lambda block: _cluster_sums(runs, block[:, :-1]))
        )

    def draw(
        self,
        sizes: Sequence[int],
        rng: np.random.Generator,
        away_from: Sequence[np.ndarray] = (),
    ) -> list[np.ndarray]:
        """Draw one independent sample per size, without replacement, in one pass.

        Sampling is uniform, or weighted by squared distance to each sample's ``away_from`` points.
        Every point gets an exponential random key per sample, and the smallest keys are selected.
        """
        limits = np.array(sizes)
        seed_offset = int(rng.integers(1 << 62))
        # In uniform sampling, more than enough keys fall below the threshold, so larger ones are
        # filtered out on the executors to reduce data transfer.
        thresholds = np.inf if away_from else _sampling_thresholds(limits, self.size)

        def sample_block(block: np.ndarray) -> np.ndarray:
            points = block[:, :-1]
            seeds = block[:, -1].astype(np.int64) + seed_offset
            keys = -np.log(((random_words(seeds, len(limits)) >> 12) + 0.5) / 2**52)
            for sample_id, centres in enumerate(away_from):
                keys[:, sample_id] /= np.maximum(
                    _min_squared_distances(points, centres), _ROUNDING_NOISE
                )
            is_candidate = keys <= thresholds
            if away_from and len(points) > limits.max():
                is_candidate &= (
                    keys <= np.partition(keys, limits.max(), axis=0)[limits.max()]
                )
            row_indices, sample_ids = np.nonzero(is_candidate)
            return np.column_stack(
                [sample_ids, keys[row_indices, sample_ids], points[row_indices]]
            )

        def merge_samples(*parts: np.ndarray) -> np.ndarray:
            merged = np.concatenate(parts)
            order = np.lexsort((merged[:, 1], merged[:, 0]))
            sample_ids = merged[order, 0].astype(int)
            return merged[
                order[
                    np.arange(len(order)) - np.searchsorted(sample_ids, sample_ids)
                    < limits[sample_ids]
                ]
            ]

        sampled = merge_samples(self.blocks.total(sample_block, merge_samples))
        if len(sampled) == 0:
            raise ValueError("There are no points to cluster")
        return np.split(
            sampled[:, 2:], np.searchsorted(sampled[:, 0], range(1, len(limits)))
        )


@contextmanager
def cached_points(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> Iterator[Points]:
    """Cache ``columns`` as points, deriving each row's sampling seed from its unique ``key``."""
    row_seed = f"shiftrightunsigned({key_hash(key, 'kmeans')}, 11)"
    with cached_blocks(rows, [*quote_identifiers(columns), row_seed]) as blocks:
        yield Points(rows, blocks)


def evaluate_centres(
    rows: DataFrame, columns: Sequence[str], *runs: np.ndarray
) -> Clustering:
    """Evaluate each set of centres in one uncached scan and return the lowest-inertia clustering."""
    totals = reduce_rows(
        rows, quote_identifiers(columns), functools.partial(_cluster_sums, runs)
    )
    return min(_build_clusterings(runs, totals), key=lambda run: run.inertia)


def kmeans_runs(
    points: Points,
    ks: Sequence[int],
    restarts: int = RESTARTS,
    init: Init = "spread",
    seed: int = DEFAULT_SEED,
) -> dict[int, list[Clustering]]:
    """Run Lloyd's algorithm to convergence over all points, ``restarts`` times for each k."""
    init_centres = {"spread": spread_starts, "random": random_starts}[init]
    k_per_run = [k for k in ks for _ in range(restarts)]
    active = dict(
        enumerate(init_centres(points, k_per_run, np.random.default_rng(seed)))
    )
    runs: dict[int, Clustering] = {}
    for _ in range(MAX_PASSES):
        runs.update(zip(active, points.measure(list(active.values())), strict=True))
        active = {
            run: runs[run].moved() for run in active if not runs[run].has_converged()
        }
        if not active:
            return dict(
                zip(
                    ks,
                    map(list, itertools.batched(runs.values(), restarts)),
                    strict=True,
                )
            )
    raise RuntimeError(f"K-means did not converge in {MAX_PASSES} passes")


def fit_kmeans(
    points: Points,
    ks: Sequence[int],
    restarts: int = RESTARTS,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """Fit k-means and return the run with the lowest inertia for each k."""
    runs = kmeans_runs(points, ks, restarts, seed=seed)
    return {
        k: min(runs_for_k, key=lambda run: run.inertia)
        for k, runs_for_k in runs.items()
    }


def fit_minibatch_kmeans(
    points: Points,
    k: int,
    batch_size: int = 1024,
    restarts: int = RESTARTS,
    seed: int = DEFAULT_SEED,
) -> Clustering:
    """Fit mini-batch k-means (Sculley 2010) and return the run with the lowest inertia on all points.

    Each run samples its own batches from all points until it meets the convergence criterion for
    several consecutive batches. One pass samples the next few batches for all active runs.
    """
    rng = np.random.default_rng(seed)
    runs = spread_starts(points, [k] * restarts, rng)
    counts = np.zeros((restarts, k))
    stable_batches = np.zeros(restarts, int)
    for _ in range(MAX_PASSES):
        run_ids = np.repeat(
            np.flatnonzero(stable_batches < _CONVERGENCE_BATCHES), _BATCHES_PER_PASS
        )
        if len(run_ids) == 0:
            return min(points.measure(runs), key=lambda run: run.inertia)
        for run, batch in zip(
            run_ids, points.draw([batch_size] * len(run_ids), rng), strict=True
        ):
            clustering = _assign_points(runs[run], batch)
            stable_batches[run] = (
                stable_batches[run] + 1 if clustering.has_converged(counts[run]) else 0
            )
            runs[run] = clustering.moved(counts[run])
            counts[run] += clustering.sizes
    raise RuntimeError(f"Mini-batch k-means did not converge in {MAX_PASSES} passes")


def spread_starts(
    points: Points, ks: Sequence[int], rng: np.random.Generator
) -> list[np.ndarray]:
    """Initialise centres for one run per k using parallel k-means++ (Bahmani et al. 2012).

    Each run samples its own candidates and clusters them, weighted by their assigned point counts.
    """
    summaries = micro_clusters(points, [_CANDIDATES_PER_CENTRE * k for k in ks], rng)
    return [
        cluster_weighted(summary.moved(), summary.sizes, k, rng).moved()
        for summary, k in zip(summaries, ks, strict=True)
    ]


def random_starts(
    points: Points, ks: Sequence[int], rng: np.random.Generator
) -> list[np.ndarray]:
    """Initialise centres for one run per k by uniform sampling, repeating points if there are too few."""
    samples = zip(points.draw(ks, rng), ks, strict=True)
    return [sample.take(range(k), axis=0, mode="wrap") for sample, k in samples]


def micro_clusters(
    points: Points, sizes: Sequence[int], rng: np.random.Generator
) -> list[Clustering]:
    """Build independent summaries of all points, each with about ``size`` well-spread micro-clusters.

    After sampling one point uniformly, two passes sample by squared distance to the candidates so
    far, and a final pass assigns every point to its nearest candidate.
    """
    candidates = points.draw([1] * len(sizes), rng)
    for _ in range(2):
        new_candidates = points.draw([size // 2 for size in sizes], rng, candidates)
        candidates = [
            np.concatenate(pair)
            for pair in zip(candidates, new_candidates, strict=True)
        ]
    return points.measure(candidates)


def cluster_weighted(
    centres: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> Clustering:
    """Merge size-weighted micro-clusters into k clusters using k-means++ and Lloyd's algorithm."""
    merged_centres = _kmeans_plus_plus(centres, weights, k, 2 + int(np.log(k)), rng)
    for _ in range(_MAX_SUMMARY_STEPS):
        clustering = _assign_points(merged_centres, centres, weights)
        if clustering.has_converged():
            return clustering
        merged_centres = clustering.moved()
    raise RuntimeError(
        f"Merging clusters did not converge in {_MAX_SUMMARY_STEPS} steps"
    )


def find_elbow(inertias: Mapping[int, float], centred: bool = False) -> int:
    """Return the k just after the largest second difference in inertia, or the k at it if ``centred``."""
    ks = sorted(inertias)
    if len(ks) < 3:
        raise ValueError("An elbow needs at least three values of k")
    second_diffs = np.diff([inertias[k] for k in ks], 2)
    return ks[int(second_diffs.argmax()) + (1 if centred else 2)]


def sort_centres(centres: np.ndarray, axis: int) -> np.ndarray:
    """Sort centres by one coordinate so that cluster IDs have a meaningful order."""
    return centres[np.argsort(centres[:, axis], kind="stable")]


def _sampling_thresholds(sample_sizes: np.ndarray, points: int) -> np.ndarray:
    """Return exponential key thresholds that oversample each size by ten standard deviations."""
    fraction = (sample_sizes + 10 * np.sqrt(sample_sizes) + 50) / max(points, 1)
    return np.where(
        fraction < 1, -np.log1p(-np.where(fraction < 1, fraction, 0)), np.inf
    )


def _min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    similarity = centres @ points.T - np.vecdot(centres, centres)[:, None] / 2
    return np.vecdot(points, points) - 2 * similarity.max(axis=0)


def _assign_points(
    centres: np.ndarray, points: np.ndarray, weights: np.ndarray | None = None
) -> Clustering:
    return _build_clusterings([centres], _cluster_sums([centres], points, weights))[0]


def _kmeans_plus_plus(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    draws: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run greedy k-means++: each new centre is the best of ``draws`` points sampled by squared distance."""
    centres = [rng.choice(points, p=weights / weights.sum())]
    min_distances = ((points - centres[0]) ** 2).sum(axis=1)
    squared_norms = np.vecdot(points, points)
    while len(centres) < k:
        sampling_weights = weights * min_distances if min_distances.any() else weights
        candidates = rng.choice(
            len(points), draws, p=sampling_weights / sampling_weights.sum()
        )
        distances = (
            squared_norms[candidates, None]
            - 2 * points[candidates] @ points.T
            + squared_norms
        )
        candidate_min_distances = np.clip(distances, 0, min_distances)
        best = (candidate_min_distances @ weights).argmin()
        centres.append(points[candidates[best]])
        min_distances = candidate_min_distances[best]
    return np.array(centres)


def _cluster_sums(
    runs: Sequence[np.ndarray], points: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return one row per run and cluster: point count, sum of squared norms and coordinate sums."""
    terms = np.column_stack([np.ones(len(points)), np.vecdot(points, points), points])
    if weights is not None:
        terms *= weights[:, None]
    coordinates = np.ascontiguousarray(points.T)
    sums = []
    for centres in runs:
        similarity = centres @ coordinates - np.vecdot(centres, centres)[:, None] / 2
        is_nearest = similarity == similarity.max(axis=0)
        if np.count_nonzero(is_nearest) > len(points):
            # Break ties between equidistant centres by choosing the lowest index.
            is_nearest &= is_nearest.cumsum(axis=0) == 1
        sums.append(is_nearest.astype(float) @ terms)
    return np.concatenate(sums)


def _build_clusterings(
    runs: Sequence[np.ndarray], totals: np.ndarray
) -> list[Clustering]:
    clusterings = []
    for centres, run_totals in zip(
        runs, np.split(totals, np.cumsum([len(run) for run in runs]))
    ):
        sizes = run_totals[:, 0]
        sum_squares = run_totals[:, 1]
        sums = run_totals[:, 2:]
        inertias = sum_squares - np.vecdot(centres, 2 * sums - sizes[:, None] * centres)
        clusterings.append(Clustering(centres, sizes, np.maximum(inertias, 0), sums))
    return clusterings
