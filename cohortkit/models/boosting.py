"""Gradient-boosted trees for 0/1 labels, using the loss and update rule of MLlib's ``GBTClassifier``.

Training takes hundreds of passes, so rows are cached at one byte per column along with their margins.
"""

import functools
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.expressions import quote_identifiers
from cohortkit.functions.hashing import DEFAULT_SEED
from cohortkit.models.bins import BLOCK_STORAGE, CODES, Binning, code_matrix
from cohortkit.models.features import FeatureEncoder, FeatureSpec
from cohortkit.models.nodes import BitmaskRouter, SplitRule
from cohortkit.models.trials import TARGET
from cohortkit.models.trunks import grow_trunks
from cohortkit.operators.metrics import PREDICTION, binary_label
from cohortkit.runtime import cached

# Refresh the cached margins after this many trees. In between, each pass applies newer trees on the fly.
_TREES_PER_CACHE = 4
_TASK_OVERHEAD_ROWS = 10_000


@dataclass(frozen=True)
class BoostedModel:
    """A fitted GBT classifier. Tree outputs include the learning rate and sum to half the log-odds."""

    encoder: FeatureEncoder
    edges: Sequence[Sequence[float]]
    trees: Sequence[np.ndarray]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` (the positive-class probability) and ``prediction`` columns."""
        trees = self.trees

        @F.arrow_udf("double")
        def score(binned: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-2 * _margins(trees, code_matrix(binned)))))

        scored_df = (
            Binning(self.encoder, self.edges)
            .transform(rows)
            .withColumn("score", score(CODES))
        )
        return scored_df.selectExpr(
            *quote_identifiers(rows.columns), "score", f"{PREDICTION} AS prediction"
        )


def fit_boosted(
    rows: DataFrame,
    features: FeatureSpec,
    label: str,
    key: str,
    *,
    trees: int = 100,
    depth: int = 3,
    rate: float = 0.1,
    seed: int = DEFAULT_SEED,
    encoder: FeatureEncoder | None = None,
) -> BoostedModel:
    """Fit a feature encoder and boosted trees with log loss. The model depends on ``key``, not row order.

    Reuses the existing cache if ``rows`` is cached. Pass an ``encoder`` fitted on ``rows`` to skip refitting.
    """
    features.check(rows, label)
    train_df = rows.selectExpr(
        *quote_identifiers([key, *features.columns]),
        f"{binary_label(label)} AS {TARGET}",
    )
    with ExitStack() as stack:
        with cached(rows if rows.is_cached else train_df):
            encoder, n_rows = encoder or features.fit(train_df), train_df.count()
            if n_rows == 0:
                raise ValueError(f"There are no rows to learn {label} from")
            binning = Binning.fit(train_df, encoder, key, n_rows, seed)
            blocks = stack.enter_context(
                binning.training_blocks(
                    train_df, key, n_rows, seed, _TASK_OVERHEAD_ROWS
                )
            )
        rule = SplitRule(binning.features_per_column, len(binning.edges), depth)
        return BoostedModel(encoder, binning.edges, _boost(blocks, rule, trees, rate))


def _boost(blocks: RDD, rule: SplitRule, count: int, rate: float) -> list[np.ndarray]:
    """Fit the first tree to the -1/+1 labels and each later tree to the negative gradient of the loss."""
    state_rdd = blocks.map(
        lambda block: (block.codes, (2 * block.labels - 1).astype(np.int8), 0.0)
    )
    trees, n_cached_trees, stale_rdds = [], 0, []
    try:
        while len(trees) < count:
            if len(trees) - n_cached_trees == _TREES_PER_CACHE:
                # Keep the stale RDD cached until the next tree's first pass has materialized the new one.
                stale_rdds.append(state_rdd)
                state_rdd = state_rdd.map(
                    functools.partial(_update_margins, trees[n_cached_trees:])
                )
                state_rdd.persist(BLOCK_STORAGE)
                n_cached_trees = len(trees)
            examples = (
                functools.partial(_gradient_examples, trees[n_cached_trees:])
                if trees
                else _label_examples
            )
            (tree,) = grow_trunks(state_rdd, examples, rule, [np.uint64(0)])
            tree["prediction"] *= rate if trees else 1
            trees.append(tree)
            if stale_rdds:
                stale_rdds.pop().unpersist()
    finally:
        for rdd in (*stale_rdds, state_rdd):
            rdd.unpersist()
    return trees


def _margins(trees: Sequence[np.ndarray], codes: np.ndarray) -> np.ndarray:
    router = BitmaskRouter(codes)
    margins = np.zeros(codes.shape[1])
    for tree in trees:
        margins += router.predictions(tree)
    return margins


def _update_margins(trees: Sequence[np.ndarray], block: tuple) -> tuple:
    codes, signs, margins = block
    return (codes, signs, _margins(trees, codes) + margins) if trees else block


def _label_examples(block: tuple, _: np.uint64) -> tuple:
    codes, signs, _ = block
    return codes, np.ones(len(signs), np.uint8), signs


def _gradient_examples(
    trees: Sequence[np.ndarray], block: tuple, _: np.uint64
) -> tuple:
    codes, signs, margins = _update_margins(trees, block)
    denominators = 2 * signs * margins
    np.exp(denominators, out=denominators)
    denominators += 1
    return (
        codes,
        np.ones(len(signs), np.uint8),
        np.divide(4 * signs, denominators, out=denominators),
    )
