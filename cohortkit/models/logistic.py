"""L2-penalised logistic regression, for many training sets and penalties at once.

A model minimises ``C * summed log loss + |weights|^2 / 2``, with an unpenalised intercept.

Newton's method reaches that optimum in about five passes, and one pass sums the gradients and
Hessians of all models together. So a nested search of 80 models costs the scans of a single fit,
where 80 MLlib fits would take thousands.
"""

import dataclasses
import functools
import itertools
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortkit.functions.expressions import codegen_split_constant
from cohortkit.models.features import FeatureEncoder, FeatureSpec, Scaling
from cohortkit.models.linear import DesignLayout, LinearModel, shared_inputs
from cohortkit.models.newton import NewtonSearch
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
from cohortkit.operators.blocks import RowBlocks, cached_blocks
from cohortkit.operators.metrics import binary_label
from cohortkit.operators.subsets import MEMBERSHIP
from cohortkit.runtime import cached

MAX_PASSES = 500

# Models share a pass as far as one task's sums for them stay within this many numbers.
_NUMBERS_PER_PASS = 1 << 20

_TARGET_AT, _FITTED_AT, _SCORED_AT = -3, -2, -1


@dataclass(frozen=True)
class LogisticSettings:
    """``c`` is the inverse strength of the penalty. ``scaling`` overrides that of the features."""

    c: float = 1.0
    scaling: Scaling | None = None

    def __post_init__(self) -> None:
        if self.c <= 0:
            raise ValueError("C must be positive")


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """Predicts whether ``label`` is 1 or true. Anything else, null included, is class 0."""

    features: FeatureSpec
    label: str

    def fit(
        self,
        rows: DataFrame,
        candidate: LogisticSettings = LogisticSettings(),
        encoder: FeatureEncoder | None = None,
    ) -> LinearModel:
        """A cache of ``rows`` and an ``encoder`` learned from them are used as they are."""
        marked = self._marked(rows, [TrainEvalSplit("true")])
        with cached(rows if rows.is_cached else marked):
            encoders = [encoder] if encoder else self.features.fit_subsets(marked, 1)
            with _fit_candidates(marked, encoders, [candidate]) as (_, (fit,)):
                return fit.model()

    @contextmanager
    def prepared(
        self,
        rows: DataFrame,
        divisions: Sequence[TrainEvalSplit],
        score_fitted: bool = False,
    ) -> Iterator[CandidateEvaluator]:
        """Trials always have their model and their fitted rows' result, which cost little more."""

        def try_candidates(candidates: Sequence[LogisticSettings]) -> list[list[Trial]]:
            with _fit_candidates(marked, encoders, candidates) as (blocks, fits):
                counts = blocks.total(
                    functools.partial(_confusion_counts, _group_fits(fits))
                )
            trials = (
                Trial(ConfusionMatrix(*scored), ConfusionMatrix(*fitted), fit.model())
                for fit, (fitted, scored) in zip(fits, counts.tolist(), strict=True)
            )
            return [
                list(of_division)
                for of_division in itertools.batched(trials, len(candidates))
            ]

        with cached(self._marked(rows, divisions)) as marked:
            encoders = self.features.fit_subsets(marked, len(divisions))
            yield try_candidates

    def _marked(
        self, rows: DataFrame, divisions: Sequence[TrainEvalSplit]
    ) -> DataFrame:
        self.features.check(rows, self.label)
        return with_split_masks(
            rows, self.features.columns, binary_label(self.label), divisions
        )


class _FitState(NamedTuple):
    subset: int
    encoder: FeatureEncoder
    design: DesignLayout
    search: NewtonSearch

    def model(self) -> LinearModel:
        return self.design.model(self.encoder, self.search.coefficients, logistic=True)


class _ModelGroup(NamedTuple):
    """What a task needs of models that share their rows and features."""

    subset: int
    design: DesignLayout
    coefficients: np.ndarray

    def members(self, block: np.ndarray, mask_at: int) -> np.ndarray:
        inside = block[:, mask_at].astype(np.int64) >> self.subset & 1
        return block.T.compress(inside, axis=1).T

    def margins(
        self, x: np.ndarray, rows: np.ndarray, slots: np.ndarray
    ) -> Iterator[np.ndarray]:
        for own in self.coefficients:
            yield x @ own[: self.design.dense] + np.bincount(rows, own[slots], len(x))


@contextmanager
def _fit_candidates(
    marked: DataFrame,
    encoders: Sequence[FeatureEncoder],
    candidates: Sequence[LogisticSettings],
) -> Iterator[tuple[RowBlocks, list[_FitState]]]:
    """One converged fit per encoder and candidate, and the blocks of rows, still cached.

    The blocks take the place of the cache of ``marked``, so the passes hold the rows only once.
    """
    variants = {
        (subset, one.scaling): dataclasses.replace(
            encoder, scaling=one.scaling or encoder.scaling
        )
        for subset, encoder in enumerate(encoders)
        for one in candidates
    }
    source, inputs, designs = shared_inputs(marked, list(variants.values()))
    design_of = dict(zip(variants, designs, strict=True))
    fits = []
    for subset, one in itertools.product(range(len(encoders)), candidates):
        design = design_of[subset, one.scaling]
        search = NewtonSearch(design.dense, design.width, one.c, design.coupled)
        fits.append(_FitState(subset, variants[subset, one.scaling], design, search))
    # Times one, which changes nothing but the way in which this wide projection is compiled.
    target = f"{TARGET} * {codegen_split_constant(1, TARGET)}"
    with cached_blocks(source, [*inputs, target, MEMBERSHIP, SCORED]) as blocks:
        marked.unpersist()
        _converge(blocks, fits)
        yield blocks, fits


def _converge(blocks: RowBlocks, fits: Sequence[_FitState]) -> None:
    # All models start from zero, so those that share a design share their first derivatives.
    leaders = {fit.design: fit for fit in fits}
    at_zero = dict(
        zip(leaders, _summed_derivatives(blocks, list(leaders.values())), strict=True)
    )
    for fit in fits:
        fit.search.advance(at_zero[fit.design])
    for _ in range(MAX_PASSES):
        fits = [fit for fit in fits if not fit.search.done]
        if not fits:
            return
        for fit, derivatives in zip(
            fits, _summed_derivatives(blocks, fits), strict=True
        ):
            fit.search.advance(derivatives)
    raise RuntimeError(f"The logistic model did not converge in {MAX_PASSES} passes")


def _summed_derivatives(
    blocks: RowBlocks, fits: Sequence[_FitState]
) -> Iterator[np.ndarray]:
    per_pass = max(
        _NUMBERS_PER_PASS // max(fit.search.derivatives_size for fit in fits), 1
    )
    for some in itertools.batched(fits, per_pass):
        totals = blocks.total(functools.partial(_derivatives, _group_fits(some)))
        yield from np.split(
            totals, np.cumsum([fit.search.derivatives_size for fit in some])[:-1]
        )


def _group_fits(fits: Sequence[_FitState]) -> list[_ModelGroup]:
    return [
        _ModelGroup(
            subset, design, np.array([fit.search.coefficients for fit in family])
        )
        for (subset, design), family in itertools.groupby(
            fits, lambda f: (f.subset, f.design)
        )
    ]


def _derivatives(families: Sequence[_ModelGroup], block: np.ndarray) -> np.ndarray:
    """Each model's log loss, gradient and Hessian over a block, end to end."""
    parts = []
    for family in families:
        design, members = family.design, family.members(block, _FITTED_AT)
        x, y = design.matrix(members), members[:, _TARGET_AT]
        rows, slots = design.wide_entries(members)
        lower_triangle = np.tri(design.dense, dtype=bool)
        coupled = slots < design.dense + design.coupled
        codes = np.full(len(x), design.coupled)
        codes[rows[coupled]] = slots[coupled] - design.dense
        for margins in family.margins(x, rows, slots):
            odds = np.exp(-np.abs(margins))
            loss = np.sum(np.log1p(odds) + np.maximum(margins, 0) - y * margins)
            errors = np.where(margins > 0, 1, odds) / (1 + odds) - y
            variances = odds / (1 + odds) ** 2
            weighted = x * np.sqrt(variances)[:, None]
            parts += [[loss], errors @ x]
            for values in (errors, variances):
                parts.append(
                    np.bincount(slots, values[rows], design.width)[design.dense :]
                )
            parts.append((weighted.T @ weighted)[lower_triangle])
            if design.coupled:
                parts += (
                    np.bincount(codes, column, design.coupled + 1)[:-1]
                    for column in x.T * variances
                )
    return np.concatenate(parts)


def _confusion_counts(families: Sequence[_ModelGroup], block: np.ndarray) -> np.ndarray:
    """Per model, the four confusion counts of its fitted and of its scored rows."""

    def count(family: _ModelGroup, mask_at: int) -> list[np.ndarray]:
        design = family.design
        members = family.members(block, mask_at)
        margins = family.margins(design.matrix(members), *design.wide_entries(members))
        labels = members[:, _TARGET_AT].astype(int)
        return [np.bincount(2 * labels + (own > 0), minlength=4) for own in margins]

    return np.concatenate(
        [
            np.stack([count(f, _FITTED_AT), count(f, _SCORED_AT)], axis=1)
            for f in families
        ]
    )
