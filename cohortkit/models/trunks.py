"""Level-wise tree growth over all cached rows, without shuffling the rows.

Each level is one Spark job: tasks build label histograms per node, which are then grouped by tree.
Only the smaller of two siblings is aggregated; the other is derived by histogram subtraction from the
parent. A level thus reads the bins of at most half the rows, and histogram size is independent of row count.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from cohortkit.models.bins import BINS
from cohortkit.models.histograms import BinCounter
from cohortkit.models.nodes import SplitRule, create_roots

# Maps a cached block and a tree's seed to the bin codes, integer weights and labels used to train the tree.
ExampleExtractor = Callable[[Any, np.uint64], tuple[np.ndarray, np.ndarray, np.ndarray]]

_COLLECTED_SUMS = 1 << 20
# Relative differences between sums below this tolerance are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-11


class _TreeGrowthState(NamedTuple):
    """A tree and its leaves ``waiting`` to be split. ``paired`` is true if their parents' histograms are cached."""

    tree: np.ndarray
    waiting: np.ndarray
    paired: bool = False


def in_groups(
    rdd: RDD, num_partitions: int, finalize_fn: Callable[[Any, Iterator], Iterable]
) -> RDD:
    """Shuffle ``((group, order), value)`` pairs and stream each group's values in order to ``finalize_fn``."""
    sorted_rdd = rdd.repartitionAndSortWithinPartitions(
        num_partitions, lambda key: hash(key[0])
    )
    return sorted_rdd.mapPartitions(
        lambda sorted_pairs: _finalize_groups(sorted_pairs, finalize_fn)
    )


def grow_trunks(
    blocks: RDD,
    examples: ExampleExtractor,
    rule: SplitRule,
    seeds: Sequence[np.uint64],
    leave_rows: int = 0,
) -> list[np.ndarray]:
    """Grow one tree per seed. Non-root nodes with at most ``leave_rows`` rows are left unsplit.

    Parent histograms are cached for the next level where they were aggregated: on the driver if they
    are small, otherwise on the executors.
    """
    states = {
        tree_id: _TreeGrowthState(create_roots(np.array([seed])), np.array([0]))
        for tree_id, seed in enumerate(seeds)
    }
    driver_sums, cached_rdds = {}, []
    try:
        while growing := {
            tree_id: state for tree_id, state in states.items() if len(state.waiting)
        }:
            partials = _partial_sums(blocks, cached_rdds, examples, rule, growing)
            split_fn, num_cached = _make_node_splitter(
                rule, growing, driver_sums, leave_rows
            ), len(cached_rdds)
            num_nodes = sum(
                len(_get_nodes_to_aggregate(state, rule)) for state in growing.values()
            )
            num_sums = (
                blocks.getNumPartitions()
                * num_nodes
                * len(rule.features_per_column)
                * BINS
            )
            if num_sums <= _COLLECTED_SUMS:
                results = list(
                    _finalize_groups(
                        sorted(partials.collect(), key=lambda pair: pair[0]), split_fn
                    )
                )
                states.update(result[:2] for result in results)
                driver_sums = {
                    tree_id: parent_sums
                    for tree_id, state, parent_sums in results
                    if state.paired
                }
            else:
                results = in_groups(
                    partials,
                    min(len(growing), math.ceil(num_sums / _COLLECTED_SUMS / 16)),
                    split_fn,
                )
                cached_rdds.append(results.persist(StorageLevel.MEMORY_AND_DISK))
                states.update(results.map(lambda result: result[:2]).collect())
                results.cleanShuffleDependencies()
                driver_sums = {}
            if num_cached:
                cached_rdds.pop(0).unpersist()
    finally:
        for results in cached_rdds:
            results.unpersist()
    return [state.tree for state in states.values()]


def get_tree_seed(tree: np.ndarray) -> np.uint64:
    return tree["seed"][0].view(np.uint64)


def _get_nodes_to_aggregate(state: _TreeGrowthState, rule: SplitRule) -> np.ndarray:
    """Return the leaves whose rows must be scanned in the next pass."""
    if not state.paired:
        return state.waiting[: rule.nodes_per_step]
    left_ids = np.unique(state.waiting - 1 | 1)
    counts = state.tree["rawCount"]
    return left_ids + (counts[left_ids + 1] < counts[left_ids])


def _partial_sums(
    blocks: RDD,
    kept: Sequence[RDD],
    examples: ExampleExtractor,
    rule: SplitRule,
    growing: Mapping[int, _TreeGrowthState],
) -> RDD:
    """Return histograms keyed by tree ID and partition. Parent histograms cached in ``kept`` sort first."""
    num_partitions = blocks.getNumPartitions()

    def sum_blocks(partition_id: int, partition_blocks: Sequence) -> Iterator[tuple]:
        counters = {}
        for tree_id, state in growing.items():
            tree = state.tree
            node_ids = _get_nodes_to_aggregate(state, rule)
            sums = np.zeros(
                (len(rule.features_per_column), len(node_ids), BINS), complex
            )
            for block_id, block in enumerate(partition_blocks):
                codes, weights, labels = examples(block, get_tree_seed(tree))
                counters.setdefault(block_id, BinCounter(codes)).add(
                    sums, tree, node_ids, weights, labels
                )
            yield (tree_id, partition_id), _pack_sums(sums)

    def emit_partials(partition_id: int, records: Iterator) -> Iterator[tuple]:
        if partition_id < num_partitions:
            return sum_blocks(partition_id, list(records))
        return (
            ((tree_id, -1), parent_sums)
            for tree_id, state, parent_sums in records
            if state.paired
        )

    return (
        blocks.context.union([blocks, *kept]) if kept else blocks
    ).mapPartitionsWithIndex(emit_partials)


def _make_node_splitter(
    rule: SplitRule,
    growing: Mapping[int, _TreeGrowthState],
    driver_sums: Mapping[int, tuple],
    leave_rows: int,
) -> Callable[[int, Iterator[tuple]], Iterator[tuple]]:
    """Build a function that splits nodes from partial histograms and yields (tree ID, state, parent histograms)."""

    def split_nodes(tree_id: int, partials: Iterator[tuple]) -> Iterator[tuple]:
        tree, pending, paired = state = growing[tree_id]
        node_ids, deferred = np.split(pending, [rule.nodes_per_step])
        parent_sums = (
            _unpack_sums(driver_sums.get(tree_id) or next(partials)) if paired else None
        )
        sums = sum(map(_unpack_sums, partials))
        if paired:
            scanned = _get_nodes_to_aggregate(state, rule)
            sibling_sums = parent_sums - sums
            sibling_sums.imag[
                (sibling_sums.real == 0)
                | (abs(sibling_sums.imag) < _ROUNDING_TOLERANCE * abs(sums.imag))
            ] = 0
            pairs = np.searchsorted(scanned, node_ids - 1 | 1)
            sums = np.hstack([sums, sibling_sums]).take(
                pairs + len(scanned) * (scanned[pairs] != node_ids), 1
            )
        bin_masks = rule.drawn_bins(tree[node_ids])
        new_tree = rule.split(tree, node_ids, bin_masks, sums[bin_masks != 0])
        if len(tree) == 1 and (total := sums[0].sum()).real:
            new_tree["rawCount"][0], new_tree["prediction"][0] = (
                total.real,
                total.imag / total.real,
            )
        children = new_tree[len(tree) :]
        splittable = len(tree) + np.flatnonzero(
            rule.may_split(children) & (children["rawCount"] > leave_rows)
        )
        paired = not len(deferred) and 0 < len(splittable) <= rule.nodes_per_step
        cache_mask = (
            np.isin(new_tree["leftChild"][node_ids], splittable - 1 | 1) & paired
        )
        yield tree_id, _TreeGrowthState(
            new_tree, np.append(deferred, splittable), paired
        ), _pack_sums(sums.compress(cache_mask, 1))

    return split_nodes


def _pack_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all bin counts and the label sums of non-empty bins, downcast where that is lossless."""
    counts = sums.real.astype(np.min_scalar_type(int(sums.real.max(initial=0))))
    label_sums = sums.take(np.flatnonzero(counts > 0)).imag
    with np.errstate(invalid="ignore"):
        int_sums = label_sums.astype(counts.dtype)
    return counts, (
        int_sums if np.array_equal(int_sums, label_sums) else label_sums.copy()
    )


def _unpack_sums(packed: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    counts, label_sums = packed
    sums = counts.astype(complex)
    sums.ravel().imag[np.flatnonzero(counts > 0)] = label_sums
    return sums


def _finalize_groups(
    sorted_pairs: Iterable[tuple], finalize_fn: Callable[[Any, Iterator], Iterable]
) -> Iterator:
    for group, pairs in itertools.groupby(sorted_pairs, lambda pair: pair[0][0]):
        yield from finalize_fn(group, (value for _, value in pairs))
