"""Random forests in which each tree is fitted on a bootstrap sample of the full training set.

Classification is treated as regression on 0/1 labels: variance ranks splits the same way as Gini
impurity, and a leaf's mean is the positive-class probability.

MLlib holds every node in one process and aggregates statistics for every active node on every
partition, which does not scale to deep trees. Here only the top levels (trunks) are trained that
way, and the subtrees below them (branches) are stored in a table. Sampling is determined by row key
and node path, so a hyperparameter search can evaluate many settings by pruning a single forest.
"""

import dataclasses
import functools
import itertools
import math
from collections import ChainMap, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.expressions import (
    quote_identifiers,
    array,
    clamp,
    aliased_columns,
    number,
)
from cohortkit.functions.hashing import DEFAULT_SEED, random_words
from cohortkit.models import branches
from cohortkit.models.bins import CODES, Binning, BinnedBlock, code_matrix
from cohortkit.models.features import FeatureEncoder, FeatureSpec
from cohortkit.models.nodes import SplitRule, find_leaves, pruned_values
from cohortkit.models.trials import (
    SCORED,
    TARGET,
    ConfusionMatrix,
    TrainEvalSplit,
    Learner,
    Trial,
    CandidateEvaluator,
    with_split_masks,
)
from cohortkit.models.trunks import grow_trunks
from cohortkit.operators.columns import require_columns
from cohortkit.operators.metrics import PREDICTION, binary_label, classification_metrics
from cohortkit.operators.subsets import in_subset
from cohortkit.runtime import cached, run_in_parallel, collect_single_row
from cohortkit.sources.outputs import OutputFolder

MAX_DEPTH = 30

# Each partition emits counts for every active node, so parallelism comes from training batches of
# trees concurrently, each on the full dataset, rather than from adding partitions.
TREES_PER_BATCH = 25
_TASK_OVERHEAD_ROWS = 25_000

# Trees up to this depth need no branch table, since their size is bounded regardless of row count.
TRUNK_DEPTH = 10

# Poisson(1) CDF scaled to uint32. A row's bootstrap weight is the number of thresholds <= a random value.
_POISSON_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]) * 2**32
).astype(np.uint32)
# Sized so that a batch of random values stays in the CPU cache during the threshold comparisons.
_DRAW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``min_split`` and ``min_leaf`` count rows in a tree's bootstrap sample, including duplicates.
    A ``max_depth`` of None uses the maximum supported depth of 30.
    """

    trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or self.min_split < 2
            or self.min_leaf < 1
            or not 0 <= self.depth <= MAX_DEPTH
        ):
            raise ValueError(f"Impossible forest settings: {self}")

    @property
    def depth(self) -> int:
        return MAX_DEPTH if self.max_depth is None else self.max_depth

    @classmethod
    def covering(cls, candidates: Sequence["ForestSettings"]) -> "ForestSettings":
        """Return the settings of the smallest forest that can be pruned to every candidate."""
        if len({candidate.min_leaf for candidate in candidates}) > 1:
            raise ValueError("A forest cannot be pruned to another min_leaf")
        return cls(
            trees=max(candidate.trees for candidate in candidates),
            max_depth=max(candidates, key=lambda candidate: candidate.depth).max_depth,
            min_split=min(candidate.min_split for candidate in candidates),
            min_leaf=candidates[0].min_leaf,
        )


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest. ``trees`` holds the trunks and ``branches`` holds the subtrees of deep trees."""

    encoder: FeatureEncoder
    settings: ForestSettings
    regression: bool
    label_range: Sequence[float]
    edges: Sequence[Sequence[float]]
    trees: Sequence[np.ndarray]
    branches: DataFrame | None

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the mean tree output: ``estimate`` for regression, otherwise ``score`` and ``prediction``."""
        scored_df = self._with_means(rows, [self.settings])
        mean_expr = clamp("_means[0]", *self.label_range)
        if self.regression:
            return scored_df.selectExpr(
                *quote_identifiers(rows.columns), f"{mean_expr} AS estimate"
            )
        scored_df = scored_df.selectExpr(
            *quote_identifiers(rows.columns), f"{mean_expr} AS score"
        )
        return scored_df.selectExpr("*", f"{PREDICTION} AS prediction")

    def pruned_means(
        self,
        rows: DataFrame,
        keep_cols: Sequence[str],
        candidates: Sequence[ForestSettings],
    ) -> DataFrame:
        """Return ``keep_cols`` and a ``means`` array of scores from the forest pruned to each candidate."""
        if ForestSettings.covering([self.settings, *candidates]) != self.settings:
            raise ValueError(
                f"A forest with {self.settings} cannot be pruned to {candidates}"
            )
        return self._with_means(rows, candidates).selectExpr(
            *quote_identifiers(keep_cols), "_means AS means"
        )

    def _with_means(
        self, rows: DataFrame, settings: Sequence[ForestSettings]
    ) -> DataFrame:
        binning = Binning(self.encoder, self.edges)
        pruning_params = [(s.trees, s.depth, s.min_split) for s in settings]
        scored_df, sum_cols = binning.transform(rows), []
        shallow_trees = {
            index: tree
            for index, tree in enumerate(self.trees)
            if tree["branch"].max() < 0
        }
        if shallow_trees:
            scored_df, sum_cols = scored_df.withColumn(
                "_sums", _trunk_sums(shallow_trees, pruning_params)
            ), ["_sums"]
        if deep_trees := [
            (index, tree)
            for index, tree in enumerate(self.trees)
            if index not in shallow_trees
        ]:
            with cached(scored_df.select(CODES).distinct()) as distinct_df:
                shape = distinct_df.count(), len(binning.features_per_column)
                for batch in itertools.batched(deep_trees, TREES_PER_BATCH):
                    sums_df = branches.branch_sums(
                        distinct_df, *shape, dict(batch), self.branches, pruning_params
                    )
                    sum_cols.append(f"_sums_{len(sum_cols)}")
                    scored_df = scored_df.join(
                        sums_df.toDF(CODES, sum_cols[-1]), CODES, "left"
                    )
        totals = (
            " + ".join(f"{col}[{index}]" for col in sum_cols)
            for index in range(len(settings))
        )
        means_expr = array(
            f"({total}) / {s.trees}" for total, s in zip(totals, settings, strict=True)
        )
        return scored_df.select("*", *aliased_columns(_means=means_expr))


@dataclass(frozen=True)
class ForestLearner(Learner):
    """Random forest estimator for a 0/1 ``label``, or a numeric one if ``regression`` is True.

    Regression considers all features at each split. Classification samples a fraction equivalent to
    the square root of the input column count, regardless of how many one-hot indicators there are.
    """

    features: FeatureSpec
    label: str
    key: str
    regression: bool = False
    seed: int = DEFAULT_SEED

    def fit(
        self,
        rows: DataFrame,
        candidate: ForestSettings = ForestSettings(),
        encoder: FeatureEncoder | None = None,
    ) -> ForestModel:
        return self.fit_each(rows, ["true"], candidate, [encoder] if encoder else ())[0]

    def fit_each(
        self,
        rows: DataFrame,
        conditions: Sequence[str],
        settings: ForestSettings,
        encoders: Sequence[FeatureEncoder] = (),
    ) -> list[ForestModel]:
        """Fit one forest per filter condition, each with its own feature encoder.

        Input that is already cached is not cached again. Pass ``encoders`` already fitted on the
        rows matching each condition to avoid refitting them.
        """
        masked_df = self._marked(
            rows, [TrainEvalSplit(condition) for condition in conditions]
        )
        with cached(rows if rows.is_cached else masked_df):
            encoders = encoders or self.features.fit_subsets(masked_df, len(conditions))
            tasks = (
                functools.partial(
                    self._grow, masked_df.filter(in_subset(subset)), encoder, settings
                )
                for subset, encoder in enumerate(encoders)
            )
            return run_in_parallel(rows.sparkSession, *tasks)

    @contextmanager
    def prepared(
        self,
        rows: DataFrame,
        splits: Sequence[TrainEvalSplit],
        score_fitted: bool = False,
    ) -> Iterator[CandidateEvaluator]:
        """Yield a function that evaluates candidate settings on each train/eval split.

        Candidates with the same ``min_leaf`` are evaluated by pruning one forest per split. That
        forest is cached and reused for later candidates, as long as it can be pruned to them.
        """
        if self.regression:
            raise ValueError(
                "Trials count right and wrong classes, so they need a classifier"
            )
        forest_cache: dict[
            tuple[int, int], tuple[ForestModel, Sequence[ForestSettings]]
        ] = {}

        def evaluate_group(
            subset: int, group: Sequence[ForestSettings]
        ) -> dict[tuple, Trial]:
            train_df = masked_df.filter(in_subset(subset))
            cache_key = (subset, group[0].min_leaf)
            forest, cached_group = forest_cache.get(cache_key, (None, ()))
            if not all(
                any(ForestSettings.covering([old, new]) == old for old in cached_group)
                for new in group
            ):
                forest = self._grow(train_df, encoders[subset], *group)
                forest_cache[cache_key] = forest, group
            eval_matrices = self._confusions(
                forest, masked_df.filter(in_subset(subset, SCORED)), group
            )
            train_matrices = (
                self._confusions(forest, train_df, group) if score_fitted else {}
            )
            return {
                (subset, c): Trial(eval_matrices[c], train_matrices.get(c))
                for c in group
            }

        def evaluate_candidates(
            candidates: Sequence[ForestSettings],
        ) -> list[list[Trial]]:
            subsets = range(len(splits))
            groups = defaultdict(list)
            for candidate in candidates:
                groups[candidate.min_leaf].append(candidate)
            pairs = itertools.product(subsets, groups.values())
            tasks = (functools.partial(evaluate_group, *pair) for pair in pairs)
            trials = ChainMap(*run_in_parallel(rows.sparkSession, *tasks))
            return [
                [trials[subset, candidate] for candidate in candidates]
                for subset in subsets
            ]

        with cached(self._marked(rows, splits)) as masked_df:
            encoders = self.features.fit_subsets(masked_df, len(splits))
            yield evaluate_candidates

    def _marked(self, rows: DataFrame, splits: Sequence[TrainEvalSplit]) -> DataFrame:
        self.features.check(rows, self.label)
        require_columns(rows, [self.key])
        target = number(self.label) if self.regression else binary_label(self.label)
        masked_df = with_split_masks(
            rows, [self.key, *self.features.columns], target, splits
        )
        return masked_df.filter(f"{TARGET} IS NOT NULL")

    def _grow(
        self, rows: DataFrame, encoder: FeatureEncoder, *candidates: ForestSettings
    ) -> ForestModel:
        """Train a forest that can be pruned to any of the ``candidates``.

        Each batch of trees is grown only as deep as the candidates that use it require.
        """
        spark = rows.sparkSession
        settings = ForestSettings.covering(candidates)
        label_aggs = aliased_columns(
            n="count(*)", low=f"min({TARGET})", high=f"max({TARGET})"
        )
        num_rows, *label_range = collect_single_row(rows.agg(*label_aggs)).values()
        if num_rows == 0:
            raise ValueError(f"There are no rows to learn {self.label} from")
        binning = Binning.fit(rows, encoder, self.key, num_rows, self.seed)
        rule = SplitRule(
            binning.features_per_column,
            len(binning.edges),
            settings.depth,
            settings.min_split,
            settings.min_leaf,
            share=1.0 if self.regression else 1 / math.sqrt(len(encoder.columns)),
            label_range=label_range,
        )
        path = (
            OutputFolder.for_job(spark, None, "trees").path
            if settings.depth > TRUNK_DEPTH
            else None
        )

        def grow_batch(tree_ids: Sequence[int]) -> list[np.ndarray]:
            batch_settings = ForestSettings.covering(
                [c for c in candidates if c.trees > tree_ids[0]]
            )
            batch_rule = dataclasses.replace(
                rule, depth=batch_settings.depth, min_split=batch_settings.min_split
            )
            if batch_rule.depth <= TRUNK_DEPTH:
                return grow_trunks(blocks, _bootstrap, batch_rule, seeds.take(tree_ids))
            trunks = grow_trunks(
                blocks,
                _bootstrap,
                batch_rule,
                seeds.take(tree_ids),
                branches.BRANCH_ROWS,
            )
            trunks = [branches.assign_branches(trunk, batch_rule) for trunk in trunks]
            branches.write_branches(
                spark, blocks, _bootstrap, batch_rule, dict(zip(tree_ids, trunks)), path
            )
            return trunks

        seeds = random_words(np.array([self.seed]), settings.trees)[0]
        batches = itertools.batched(range(settings.trees), TREES_PER_BATCH)
        with binning.training_blocks(
            rows, self.key, num_rows, self.seed, _TASK_OVERHEAD_ROWS
        ) as blocks:
            tree_batches = run_in_parallel(
                spark,
                *(functools.partial(grow_batch, tree_ids) for tree_ids in batches),
            )
        trees = list(itertools.chain(*tree_batches))
        branches_df = branches.read_branches(spark, path) if path else None
        return ForestModel(
            encoder,
            settings,
            self.regression,
            label_range,
            binning.edges,
            trees,
            branches_df,
        )

    def _confusions(
        self, forest: ForestModel, rows: DataFrame, candidates: Sequence[ForestSettings]
    ) -> dict[ForestSettings, ConfusionMatrix]:
        scored_df = forest.pruned_means(
            rows, [self.key, TARGET], candidates
        ).selectExpr(f"{TARGET} AS label", "posexplode(means) AS (pruning, score)")
        matrices = dict.fromkeys(candidates, ConfusionMatrix())
        for row in classification_metrics(scored_df, ["pruning"]).take(len(candidates)):
            matrices[candidates[row.pruning]] = ConfusionMatrix(
                row.tn, row.fp, row.fn, row.tp
            )
        return matrices


def _bootstrap(
    block: BinnedBlock, seed: np.uint64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's bin codes, Poisson bootstrap weights and labels for one tree.

    Row keys are already hashed, so multiplying by the seed gives each tree its own random values.
    """
    weights = np.zeros(len(block.hashes), np.uint8)
    for start in range(0, len(weights), _DRAW_BATCH_SIZE):
        batch = slice(start, start + _DRAW_BATCH_SIZE)
        random_values = (block.hashes[batch] * (seed | 1) >> 32).astype(np.uint32)
        batch_weights = weights[batch]
        for threshold in _POISSON_THRESHOLDS[
            _POISSON_THRESHOLDS <= random_values.max()
        ]:
            batch_weights += (random_values >= threshold).view(np.uint8)
    return block.codes, weights, block.labels


def _trunk_sums(
    trees: dict[int, np.ndarray], pruning_params: Sequence[tuple[int, int, int]]
) -> Column:
    """Sum each row's predictions from trunk-only trees for every pruning setting, without a shuffle."""
    tree_counts = np.array([p[0] for p in pruning_params])
    limits = [p[1:] for p in pruning_params]
    trees_with_values = [
        (tree, pruned_values(tree, limits) * (index < tree_counts))
        for index, tree in trees.items()
    ]

    @F.arrow_udf("array<double>")
    def sum_predictions(binned: pa.Array) -> pa.Array:
        codes = code_matrix(binned)
        sums = sum(
            node_values.take(find_leaves(tree, codes), 0)
            for tree, node_values in trees_with_values
        )
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1, dtype=np.int32) * len(tree_counts), sums.ravel()
        )

    return sum_predictions(CODES)
