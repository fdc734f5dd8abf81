"""Decision tree nodes, row routing, histogram aggregation and split finding."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cohortkit.functions.hashing import random_words
from cohortkit.models.bins import BINS

# A row is routed to ``leftChild``, or to ``leftChild + 1`` if the bit for its bin in ``column`` is set
# in ``rightBins``. A leaf points to itself and may continue in the subtree given by ``branch``.
NODE_DTYPE = np.dtype(
    [
        *(
            (name, "<i4")
            for name in ("column", "rightBins", "leftChild", "depth", "branch")
        ),
        *(("rawCount", "<i8"), ("prediction", "<f8"), ("seed", "<i8")),
    ]
)

_SUMS_PER_STEP = 1 << 22
_CELLS_PER_BATCH = 1 << 15
# Nodes with at least this many rows in a block justify separate NumPy calls. Smaller nodes are batched.
_LARGE_NODE_ROWS = 256


def create_roots(seeds: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(seeds), NODE_DTYPE)
    nodes["leftChild"], nodes["branch"], nodes["seed"] = (
        np.arange(len(seeds)),
        -1,
        seeds.view(np.int64),
    )
    return nodes


def descend(
    tree: np.ndarray,
    codes: np.ndarray,
    row_ids: np.ndarray,
    node_ids: np.ndarray,
    levels: int,
) -> np.ndarray:
    """Route each row ``levels`` levels down from its node in ``node_ids`` and return the nodes reached."""
    offsets = tree["column"].astype(int) * codes.shape[1]
    left_children = tree["leftChild"].astype(int)
    right_bins = tree["rightBins"].astype(int)
    flat_codes = codes.ravel()
    for _ in range(levels):
        bins = flat_codes.take(
            offsets.take(node_ids, mode="wrap") + row_ids, mode="wrap"
        )
        node_ids = left_children.take(node_ids, mode="wrap") + (
            right_bins.take(node_ids, mode="wrap") >> bins & 1
        )
    return node_ids


class BitmaskRouter:
    """Routes a block's rows through trees using one bit per row, processing 64 rows per operation.

    Faster than ``descend`` for small trees. The mask of each distinct split is cached across trees.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self._codes, self._right_sides = codes, {}

    def places(
        self, tree: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each row reaches one of ``leaves`` and, if so, that leaf's index in ``leaves``."""
        splits = tree[["column", "rightBins", "leftChild"]].tolist()
        num_rows = self._codes.shape[1]
        # A row carries the index of the first requested leaf under its node, so only going right changes it.
        first_leaf = node_positions(tree, leaves).tolist()
        for node in reversed(range(len(tree))):
            if (left := splits[node][2]) != node:
                first_leaf[node] = first_leaf[left + (first_leaf[left] < 0)]
        reached, *bit_planes = np.zeros(
            (1 + (len(leaves) - 1).bit_length(), math.ceil(num_rows / 8)), np.uint8
        )
        stack = [(0, ~reached)]
        while stack:
            node, row_mask = stack.pop()
            column, right_bins, left = splits[node]
            if left == node:
                reached |= row_mask
                continue
            right_mask = row_mask & self._right_side(column, right_bins)
            if first_leaf[left] >= 0:
                stack.append((left, np.bitwise_xor(row_mask, right_mask, out=row_mask)))
            if first_leaf[left + 1] >= 0:
                stack.append((left + 1, right_mask))
                changed_bits = first_leaf[node] ^ first_leaf[left + 1]
                for bit in range(changed_bits.bit_length()):
                    if changed_bits >> bit & 1:
                        bit_planes[bit] ^= right_mask
        positions = np.zeros(num_rows, np.min_scalar_type(len(leaves) - 1))
        for plane in reversed(bit_planes):
            positions += positions
            positions += np.unpackbits(plane, count=num_rows)
        return (
            np.unpackbits(reached, count=num_rows).view(bool),
            positions ^ first_leaf[0],
        )

    def predictions(self, tree: np.ndarray) -> np.ndarray:
        """Return the prediction of the leaf that each row reaches."""
        leaves = np.flatnonzero(tree["leftChild"] == np.arange(len(tree)))
        return (
            tree["prediction"]
            .take(leaves)
            .take(self.places(tree, leaves)[1], mode="wrap")
        )

    def _right_side(self, column: int, right_bins: int) -> np.ndarray:
        if (column, right_bins) not in self._right_sides:
            bins = self._codes[column]
            split_bin = (right_bins & -right_bins).bit_length() - 1
            goes_right = bins == split_bin if right_bins > 0 else bins >= split_bin
            self._right_sides[column, right_bins] = np.packbits(goes_right)
        return self._right_sides[column, right_bins]


def find_leaves(
    trunk: np.ndarray, codes: np.ndarray, row_ids: np.ndarray | None = None
) -> np.ndarray:
    if codes.shape[1] < BINS * len(trunk):
        row_ids = np.arange(codes.shape[1]) if row_ids is None else row_ids
        return descend(
            trunk, codes, row_ids, np.zeros(len(row_ids), int), trunk["depth"].max()
        )
    leaves = np.flatnonzero(trunk["leftChild"] == np.arange(len(trunk)))
    _, positions = BitmaskRouter(codes).places(trunk, leaves)
    return leaves.take(positions if row_ids is None else positions.take(row_ids))


def node_positions(tree: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Return each tree node's index in ``node_ids``, or -1 if it is absent."""
    positions = np.full(len(tree), -1)
    positions[node_ids] = np.arange(len(node_ids))
    return positions


@dataclass(frozen=True)
class SplitRule:
    """Selects the split that most reduces squared error, sampling a ``share`` of the features per node.

    Feature sampling depends only on a node's path, so nodes can be split anywhere and in any order.
    """

    features_per_column: Sequence[int]
    ordered_columns: int
    depth: int
    min_split: int = 2
    min_leaf: int = 1
    share: float = 1.0
    label_range: Sequence[float] = (-math.inf, math.inf)

    @property
    def nodes_per_step(self) -> int:
        return max(_SUMS_PER_STEP // (2 * BINS * len(self.features_per_column)), 1)

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        has_min_rows = nodes["rawCount"] >= max(self.min_split, 2 * self.min_leaf)
        return (
            has_min_rows
            & (nodes["depth"] < self.depth)
            & ~np.isin(nodes["prediction"], self.label_range)
        )

    def drawn_bins(self, nodes: np.ndarray) -> np.ndarray:
        """Sample features and return a bitmask of candidate split bins for each column and node."""
        sizes = np.array(self.features_per_column)
        bin_masks = np.zeros((len(sizes), len(nodes)), int)
        offsets = np.cumsum(sizes) - sizes
        if sample_size := math.ceil(self.share * sizes.sum()):
            random_keys = random_words(nodes["seed"], sizes.sum() + 2)[:, 2:]
            is_sampled = (
                random_keys
                <= np.partition(random_keys, sample_size - 1)[:, sample_size - 1, None]
            )
            bits = 2 << np.arange(sizes.sum()) - np.repeat(offsets, sizes)
            bits[: self.ordered_columns] = -1
            bin_masks[sizes > 0] = np.add.reduceat(
                is_sampled * bits, offsets[sizes > 0], axis=1
            ).T
        return bin_masks

    def bin_sums(
        self,
        bin_masks: np.ndarray,
        codes: np.ndarray,
        row_ids: np.ndarray,
        sizes: np.ndarray,
        weights: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Build a histogram for each sampled (column, node) pair.

        ``row_ids`` must be grouped by node, with ``sizes`` giving each node's row count. Sums are complex
        numbers, so one addition updates both the count (real) and the label sum (imaginary).
        """
        (columns, positions), starts = np.nonzero(bin_masks), np.cumsum(sizes) - sizes
        sums = np.zeros((len(columns), BINS), complex)
        row_stats = np.empty(len(row_ids), complex)
        row_stats.real = weights.take(row_ids)
        row_stats.imag = row_stats.real * labels.take(row_ids)
        sizes = sizes.take(positions)
        starts = starts.take(positions)
        large = np.flatnonzero(sizes >= _LARGE_NODE_ROWS)
        for pair, column, start, size in np.c_[
            large, columns[large], starts[large], sizes[large]
        ].tolist():
            idx = slice(start, start + size)
            np.add.at(
                sums[pair],
                codes[column].take(row_ids[idx], mode="wrap").astype(np.intp),
                row_stats[idx],
            )
        small = np.flatnonzero(sizes < _LARGE_NODE_ROWS)
        for pairs in np.array_split(small, sizes[small].sum() // _CELLS_PER_BATCH + 1):
            counts = sizes[pairs]
            idx = np.arange(counts.sum()) + np.repeat(
                starts[pairs] - np.cumsum(counts) + counts, counts
            )
            bins = codes.ravel().take(
                np.repeat(columns[pairs] * codes.shape[1], counts) + row_ids.take(idx)
            )
            np.add.at(
                sums.ravel(),
                np.repeat(pairs * BINS, counts) + bins,
                row_stats.take(idx),
            )
        return sums

    def split(
        self,
        tree: np.ndarray,
        node_ids: np.ndarray,
        bin_masks: np.ndarray,
        sums: np.ndarray,
    ) -> np.ndarray:
        """Return the tree with each given node's best positive-gain split applied. Ties go to the first."""
        columns, positions = np.nonzero(bin_masks)
        allowed = np.unpackbits(
            bin_masks[columns, positions].astype("<i4").view(np.uint8),
            bitorder="little",
        )
        candidates = np.flatnonzero(allowed.view(bool) & (sums.real > 0).ravel())
        cumulative = np.cumsum(sums, axis=1)
        pairs = candidates // BINS

        # One side holds all bins up to the candidate (numeric columns) or a single bin (categorical columns).
        is_ordered = columns.take(pairs) < self.ordered_columns
        node_pos = positions.take(pairs)
        side = np.where(is_ordered, cumulative.take(candidates), sums.take(candidates))
        rest = cumulative[:, -1].take(pairs) - side
        mean = side.imag / side.real
        rest_mean = rest.imag / np.maximum(rest.real, 1)
        valid = (np.minimum(side.real, rest.real) >= self.min_leaf) & (
            abs(mean - rest_mean) > 1e-12 * abs(mean)
        )
        gains = np.where(valid, side.real * rest.real * (mean - rest_mean) ** 2, 0)
        max_gains = np.zeros(len(node_ids))
        np.maximum.at(max_gains, node_pos, gains)
        best = np.flatnonzero(valid & (gains >= max_gains.take(node_pos) * (1 - 1e-12)))
        best = best[np.unique(node_pos[best], return_index=True)[1]]

        parents = node_ids[node_pos[best]]
        is_ordered = is_ordered[best]
        bins = candidates[best] % BINS
        child_sums = np.column_stack([side[best], rest[best]])
        child_sums = np.where(
            is_ordered[:, None], child_sums, child_sums[:, ::-1]
        ).ravel()
        children = create_roots(random_words(tree["seed"][parents], 2).ravel())
        children["leftChild"] += len(tree)
        children["depth"] = np.repeat(tree["depth"][parents] + 1, 2)
        children["rawCount"], children["prediction"] = (
            child_sums.real,
            child_sums.imag / child_sums.real,
        )
        new_tree = np.concatenate([tree.view(np.uint8), children.view(np.uint8)]).view(
            NODE_DTYPE
        )
        new_tree["column"][parents] = columns[pairs[best]]
        new_tree["leftChild"][parents] = children["leftChild"][::2]
        new_tree["rightBins"][parents] = (np.where(is_ordered, -2, 1) << bins).astype(
            np.int32
        )
        return new_tree


def pruned_values(
    tree: np.ndarray,
    limits: Sequence[tuple[int, int]],
    root_values: np.ndarray | None = None,
) -> np.ndarray:
    """Return each node's prediction under each (max depth, min split size) limit.

    Descendants of a pruned node inherit its prediction. If given, ``root_values`` overrides the roots.
    """
    max_depths, min_splits = np.array(limits).T
    values = np.repeat(tree["prediction"][:, None], len(limits), axis=1)
    level = np.arange(1 if root_values is None else len(root_values))
    if root_values is not None:
        values[level] = root_values
    while len(level := level[tree["leftChild"][level] != level]):
        is_pruned = (tree["depth"][level, None] >= max_depths) | (
            tree["rawCount"][level, None] < min_splits
        )
        left = tree["leftChild"][level]
        for children in (left, left + 1):
            values[children] = np.where(is_pruned, values[level], values[children])
        level = np.concatenate([left, left + 1])
    return values
