"""Lower subtrees (branches) of deep trees, stored as a table because their size scales with the data.

Below its top levels (the trunk), a tree has too many nodes to aggregate in every task. The trunk's
leaves are therefore grouped into branches of bounded size, and rows are shuffled by branch for
training or scoring (Panda et al. 2009). The splits are the same as if the trunk had kept growing.
"""

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from cohortkit.models.bins import CODES
from cohortkit.models.nodes import (
    NODE_DTYPE,
    SplitRule,
    descend,
    find_leaves,
    node_positions,
    pruned_values,
)
from cohortkit.models.trunks import ExampleExtractor, in_groups, get_tree_seed
from cohortkit.runtime import checkpoint_to_shared_dir
from cohortkit.sources import files

# Maximum rows per trunk leaf. A branch has fewer than twice this many.
BRANCH_ROWS = 1 << 16

_BYTES_PER_TASK = 64 << 20
_BYTES_PER_SHUFFLE = 1 << 30
_SCHEMA = "tree int, branch int, nodes binary"


def assign_branches(trunk: np.ndarray, rule: SplitRule) -> np.ndarray:
    """Return a copy of the trunk with a ``branch`` ID assigned to each leaf."""
    assigned = trunk.copy()
    is_leaf = trunk["leftChild"] == np.arange(len(trunk))
    sizes = trunk["rawCount"][is_leaf] * rule.may_split(trunk[is_leaf])
    assigned["branch"][is_leaf] = (np.cumsum(sizes) - sizes) // BRANCH_ROWS
    return assigned


def write_branches(
    spark: SparkSession,
    blocks: RDD,
    examples: ExampleExtractor,
    rule: SplitRule,
    trunks: Mapping[int, np.ndarray],
    path: str,
) -> None:
    """Grow each trunk's branches and write them to ``path``, batching trees to limit shuffle size."""
    max_rows = max(max(int(trunk["rawCount"][0]) for trunk in trunks.values()), 1)
    tree_bytes = max_rows * (len(rule.features_per_column) + 16)
    for tree_ids in itertools.batched(trunks, max(_BYTES_PER_SHUFFLE // tree_bytes, 1)):
        n_partitions = math.ceil(len(tree_ids) * tree_bytes / _BYTES_PER_TASK)
        branches_rdd = _grow_branches(
            blocks,
            examples,
            rule,
            {tree_id: trunks[tree_id] for tree_id in tree_ids},
            n_partitions,
        )
        files.write_table(
            spark.createDataFrame(branches_rdd, _SCHEMA), f"{path}/{tree_ids[0]:04d}"
        )
        branches_rdd.cleanShuffleDependencies()


def read_branches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path, recursiveFileLookup=True)


def branch_sums(
    distinct_df: DataFrame,
    n: int,
    width: int,
    trunks: Mapping[int, np.ndarray],
    branches_df: DataFrame,
    pruning_configs: Sequence[tuple[int, int, int]],
) -> DataFrame:
    """Sum the predictions of the trees in ``trunks`` for ``n`` distinct rows of ``width`` bin codes.

    The ``_sums`` column has one entry per pruning config: (tree count, max depth, min split size).
    """
    limits = sorted({config[1:] for config in pruning_configs})
    last_tree_ids = [
        max((tree_id for tree_id in trunks if tree_id < config[0]), default=-1)
        for config in pruning_configs
    ]
    row_bytes = len(trunks) * (width + 8 + 8 * len(limits))
    block_rows = max(_BYTES_PER_TASK // row_bytes, 1)

    def pack_blocks(partition_id: int, rows: Iterator) -> Iterator[tuple]:
        for index, batch in enumerate(
            itertools.batched((row[0] for row in rows), 2 * block_rows)
        ):
            codes = np.frombuffer(b"".join(batch), np.uint8).reshape(-1, width)
            yield (index * n_partitions + partition_id, (-1, 0)), np.ascontiguousarray(
                codes.T
            )

    def route_to_branches(keyed_block: tuple) -> Iterator[tuple]:
        (block_id, _), codes = keyed_block
        all_rows = np.arange(codes.shape[1], dtype=np.min_scalar_type(codes.shape[1]))
        for tree_id, trunk in trunks.items():
            for branch, rows, leaf_ids in _group_by_branch(
                trunk, all_rows, find_leaves(trunk, codes)
            ):
                yield ((tree_id, branch), block_id), (
                    block_id,
                    rows,
                    leaf_ids,
                    _take_rows(codes, rows),
                )

    def score_branch(branch_key: tuple[int, int], chunks: Iterator) -> Iterator[tuple]:
        leaves, tree = _branch_roots(trunks[branch_key[0]], branch_key[1])
        if isinstance(first := next(chunks), bytes):
            tree = np.frombuffer(first, NODE_DTYPE)
        else:
            chunks = itertools.chain([first], chunks)
        values = pruned_values(
            tree, limits, pruned_values(trunks[branch_key[0]], limits)[leaves]
        )
        for batch in _batch_pieces(chunks):
            block_ids, rows, node_ids, codes = zip(*batch, strict=True)
            node_ids = np.searchsorted(leaves, np.concatenate(node_ids))
            node_ids = descend(
                tree,
                np.hstack(codes),
                np.arange(len(node_ids)),
                node_ids,
                np.ptp(tree["depth"]),
            )
            for block_id, chunk_rows, leaf_ids in zip(
                block_ids, rows, np.split(node_ids, np.cumsum([*map(len, rows)]))
            ):
                yield (block_id, branch_key), (
                    branch_key[0],
                    chunk_rows,
                    *_unique_node_values(values, leaf_ids),
                )

    def sum_predictions(_: int, chunks: Iterator) -> Iterator[tuple]:
        codes = next(chunks)
        running_sums = np.zeros((codes.shape[1], len(limits)))
        sums = np.zeros((len(pruning_configs), codes.shape[1]))
        for tree_id, predictions in itertools.groupby(chunks, lambda chunk: chunk[0]):
            value_idx = np.empty(len(running_sums), int)
            value_tables = []
            offset = 0
            for _, rows, values, local_idx in predictions:
                value_idx[rows], offset = local_idx.astype(int) + offset, offset + len(
                    values
                )
                value_tables.append(values)
            running_sums += np.concatenate(value_tables).take(value_idx, 0)
            for total, config, last_tree_id in zip(
                sums, pruning_configs, last_tree_ids, strict=True
            ):
                if tree_id == last_tree_id:
                    total[:] = running_sums[:, limits.index(config[1:])]
        return zip(map(bytes, codes.T), sums.T.tolist(), strict=True)

    n_partitions = max(math.ceil(n / block_rows), 1)
    sorted_df = distinct_df.repartition(n_partitions, CODES).sortWithinPartitions(CODES)
    blocks_rdd = sorted_df.rdd.mapPartitionsWithIndex(pack_blocks)
    selected_df = branches_df.filter(f"tree BETWEEN {min(trunks)} AND {max(trunks)}")
    branches_rdd = selected_df.rdd.map(
        lambda row: (((row.tree, row.branch), -1), bytes(row.nodes))
    )
    node_bytes = (
        sum(int(trunk["rawCount"][0]) for trunk in trunks.values())
        * NODE_DTYPE.itemsize
    )
    routed_rdd = blocks_rdd.flatMap(route_to_branches).union(branches_rdd)
    predictions_rdd = in_groups(
        routed_rdd, max(n_partitions, node_bytes // _BYTES_PER_TASK), score_branch
    )
    sums_rdd = in_groups(
        predictions_rdd.union(blocks_rdd), n_partitions, sum_predictions
    )
    schema = f"{CODES} binary, _sums array<double>"
    sums_df = checkpoint_to_shared_dir(
        distinct_df.sparkSession.createDataFrame(sums_rdd, schema, verifySchema=False)
    )
    sums_rdd.cleanShuffleDependencies()
    return sums_df


def _grow_branches(
    blocks: RDD,
    examples: ExampleExtractor,
    rule: SplitRule,
    trunks: Mapping[int, np.ndarray],
    n_partitions: int,
) -> RDD:
    def route_to_branches(
        partition_id: int, partition_blocks: Iterator
    ) -> Iterator[tuple]:
        for index, block in enumerate(partition_blocks):
            for tree_id, trunk in trunks.items():
                codes, weights, labels = examples(block, get_tree_seed(trunk))
                sampled_rows = np.flatnonzero(weights > 0)
                row_leaves = find_leaves(trunk, codes, sampled_rows)
                can_split = rule.may_split(trunk).take(row_leaves)
                for branch, rows, leaf_ids in _group_by_branch(
                    trunk, sampled_rows[can_split], row_leaves[can_split]
                ):
                    chunk = (
                        leaf_ids,
                        _take_rows(codes, rows),
                        weights.take(rows),
                        labels.take(rows),
                    )
                    yield ((tree_id, branch), (partition_id, index)), chunk

    def grow_branch(
        branch_key: tuple[int, int], chunks: Iterator[tuple]
    ) -> Iterator[tuple]:
        leaves, tree = _branch_roots(trunks[branch_key[0]], branch_key[1])
        node_ids, codes, weights, labels = map(np.hstack, zip(*chunks, strict=True))
        rows = np.arange(len(node_ids))
        node_ids = np.searchsorted(leaves, node_ids)
        frontier = np.flatnonzero(rule.may_split(tree))
        while len(frontier):
            n_nodes = len(tree)
            positions = node_positions(tree, frontier).take(node_ids) + 1
            offsets = np.cumsum(np.bincount(positions, minlength=len(frontier) + 1))
            active_idx = np.argsort(
                positions.astype(np.min_scalar_type(len(frontier))), kind="stable"
            )[offsets[0] :]
            rows = rows.take(active_idx)
            node_ids = node_ids.take(active_idx)
            offsets = offsets - offsets[0]
            for batch in np.array_split(
                np.arange(len(frontier)), math.ceil(len(frontier) / rule.nodes_per_step)
            ):
                sampled_bins = rule.drawn_bins(tree.take(frontier[batch]))
                batch_rows = rows[offsets[batch[0]] : offsets[batch[-1] + 1]]
                histograms = rule.bin_sums(
                    sampled_bins,
                    codes,
                    batch_rows,
                    np.diff(offsets)[batch],
                    weights,
                    labels,
                )
                tree = rule.split(tree, frontier[batch], sampled_bins, histograms)
            frontier = n_nodes + np.flatnonzero(rule.may_split(tree[n_nodes:]))
            node_ids = descend(tree, codes, rows, node_ids, 1)
        # Clear the seeds: they are no longer needed and would not compress.
        tree["seed"] = 0
        yield *branch_key, tree.tobytes()

    return in_groups(
        blocks.mapPartitionsWithIndex(route_to_branches), n_partitions, grow_branch
    )


def _group_by_branch(
    trunk: np.ndarray, rows: np.ndarray, leaf_ids: np.ndarray
) -> Iterator[tuple]:
    """Yield (branch ID, row indices, trunk leaf IDs) for each branch that receives rows."""
    branch_ids = trunk["branch"].astype(np.min_scalar_type(len(trunk))).take(leaf_ids)
    groups = np.split(
        np.argsort(branch_ids, kind="stable"), np.cumsum(np.bincount(branch_ids))
    )
    leaf_ids = leaf_ids.astype(branch_ids.dtype)
    return (
        (branch, rows.take(group), leaf_ids.take(group))
        for branch, group in enumerate(groups)
        if len(group)
    )


def _take_rows(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select rows like ``codes.take(rows, 1)``, but skip the per-column bounds check."""
    return codes.take(rows, 1, mode="wrap")


def _unique_node_values(
    values: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values of the distinct nodes in ``node_ids`` and each row's index into those values."""
    unique_nodes = np.flatnonzero(np.bincount(node_ids) > 0)
    value_idx = node_positions(values, unique_nodes).take(node_ids)
    return values.take(unique_nodes, 0), value_idx.astype(
        np.min_scalar_type(len(unique_nodes))
    )


def _branch_roots(trunk: np.ndarray, branch: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a branch's trunk leaves, and copies of those leaves to use as its roots."""
    leaves = np.flatnonzero(trunk["branch"] == branch)
    tree = trunk[leaves]
    tree["leftChild"] = np.arange(len(leaves))
    return leaves, tree


def _batch_pieces(chunks: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Group row chunks into scoring batches whose size stays bounded even for skewed branches."""
    batch, n_rows = [], 0
    for chunk in chunks:
        batch.append(chunk)
        if (n_rows := n_rows + len(chunk[1])) >= BRANCH_ROWS:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch
