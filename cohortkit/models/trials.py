"""Classifier-agnostic interfaces and result types for model selection."""

import itertools
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame

from cohortkit.functions.expressions import quote_identifiers
from cohortkit.operators.subsets import MAX_SUBSETS, MEMBERSHIP, membership_mask

TARGET = "_target"
SCORED = "_scored"


class Model(Protocol):
    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's output columns to raw rows."""


class TrainEvalSplit(NamedTuple):
    """SQL predicates selecting the training rows (for both encoder and model) and the evaluation rows."""

    fit: str
    score: str = "false"


def with_split_masks(
    df: DataFrame, columns: Sequence[str], target: str, splits: Sequence[TrainEvalSplit]
) -> DataFrame:
    """Select the columns and target, plus bitmasks of each row's training and evaluation splits."""
    return df.selectExpr(
        *quote_identifiers(columns),
        f"{target} AS {TARGET}",
        f"{membership_mask([split.fit for split in splits])} AS {MEMBERSHIP}",
        f"{membership_mask([split.score for split in splits])} AS {SCORED}",
    )


class ConfusionMatrix(NamedTuple):
    """Binary confusion matrix. Metrics treat class 1 as positive and are 0 when undefined."""

    tn: int = 0
    fp: int = 0
    fn: int = 0
    tp: int = 0

    @property
    def n(self) -> int:
        return sum(self)

    @property
    def positives(self) -> int:
        return self.fn + self.tp

    @property
    def accuracy(self) -> float:
        return (self.tp + self.tn) / max(self.n, 1)

    @property
    def precision(self) -> float:
        return self.tp / max(self.tp + self.fp, 1)

    @property
    def recall(self) -> float:
        return self.tp / max(self.positives, 1)

    @property
    def f1(self) -> float:
        return 2 * self.tp / max(2 * self.tp + self.fp + self.fn, 1)


class Trial(NamedTuple):
    """Evaluation (``scored``) and training (``fitted``) results for one candidate on one split."""

    scored: ConfusionMatrix
    fitted: ConfusionMatrix | None = None
    model: Model | None = None


CandidateEvaluator = Callable[[Sequence[Any]], list[list[Trial]]]


class Learner(ABC):
    """An estimator that always fits feature preprocessing and a model together."""

    @abstractmethod
    def fit(self, df: DataFrame, candidate: Any) -> Model:
        """Fit on all rows with the given hyperparameters."""

    @abstractmethod
    def prepared(
        self, df: DataFrame, splits: Sequence[TrainEvalSplit], score_train: bool = False
    ) -> AbstractContextManager[CandidateEvaluator]:
        """Fit preprocessing once per split and yield a function that evaluates candidates.

        The function returns one trial per split and candidate. ``score_train`` populates ``Trial.fitted``.
        """

    def try_out(
        self,
        df: DataFrame,
        splits: Sequence[TrainEvalSplit],
        candidates: Sequence[Any],
        score_train: bool = False,
    ) -> list[list[Trial]]:
        """Evaluate every candidate on every split, batching to support any number of splits."""
        trials = []
        for split_batch in itertools.batched(splits, MAX_SUBSETS):
            with self.prepared(df, split_batch, score_train) as evaluate_candidates:
                trials += evaluate_candidates(candidates)
        return trials
