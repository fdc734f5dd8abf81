"""Simple linear regression: in closed form, per group, and by gradient descent."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortkit.functions.expressions import quote_identifiers, aliased_columns, quoted
from cohortkit.models.features import FeatureEncoder, NumericFeature
from cohortkit.models.linear import LinearModel
from cohortkit.operators.cleaning import drop_incomplete_rows
from cohortkit.runtime import collect_single_row

_MOMENTS = {
    "n": "count(*)",
    "mean_x": "avg(x)",
    "mean_y": "avg(y)",
    "deviation_x": "if(min(x) < max(x), stddev_pop(x), 0)",
    "deviation_y": "if(min(y) < max(y), stddev_pop(y), 0)",
    "covariance": "if(min(y) < max(y), covar_pop(x, y), 0)",
}


class Line(NamedTuple):
    slope: float
    intercept: float

    def as_model(self, feature: str) -> LinearModel:
        encoder = FeatureEncoder("unscaled", [NumericFeature(feature)])
        return LinearModel(encoder, [self.slope], self.intercept)


class Epoch(NamedTuple):
    """The state after an update: ``theta`` on the z-scored feature, and the same line unscaled."""

    epoch: int
    theta0: float
    theta1: float
    mse: float
    slope: float
    intercept: float


@dataclass(frozen=True)
class LineMoments:
    """Sufficient statistics for the squared error of a simple linear regression."""

    n: int
    mean_x: float
    mean_y: float
    deviation_x: float
    deviation_y: float
    covariance: float

    def least_squares(self) -> Line:
        slope = self.covariance / self.deviation_x**2
        return Line(slope, self.mean_y - slope * self.mean_x)

    def descend(self, learning_rate: float = 0.1, epochs: int = 200) -> Iterator[Epoch]:
        """Run batch gradient descent on the mean squared error, from zero, on the z-scored feature.

        The full-batch gradient depends only on the moments, so the trajectory is the same as if
        all rows were scanned in every epoch.
        """
        optimal_theta1 = self.covariance / self.deviation_x
        min_mse = max(self.deviation_y**2 - optimal_theta1**2, 0.0)
        theta0 = theta1 = 0.0
        for epoch in range(1, epochs + 1):
            theta0 -= learning_rate * 2 * (theta0 - self.mean_y)
            theta1 -= learning_rate * 2 * (theta1 - optimal_theta1)
            mse = min_mse + (theta0 - self.mean_y) ** 2 + (theta1 - optimal_theta1) ** 2
            slope = theta1 / self.deviation_x
            yield Epoch(epoch, theta0, theta1, mse, slope, theta0 - slope * self.mean_x)


def filter_positive_outcomes(rows: DataFrame, feature: str, target: str) -> DataFrame:
    """Keep rows with a non-missing feature and a positive target; a target of 0 means "no outcome"."""
    return drop_incomplete_rows(rows, [feature, target]).filter(f"{quoted(target)} > 0")


def line_moments(rows: DataFrame, x: str, y: str) -> LineMoments:
    """Compute moments over rows with both columns present. Raise ``ValueError`` if ``x`` does not vary."""
    moments = LineMoments(**collect_single_row(_moments(rows, x, y, [])))
    if not moments.deviation_x:
        raise ValueError(
            f"Cannot fit a line: {x} does not vary over the {moments.n} usable rows"
        )
    return moments


def fit_lines(rows: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's least-squares slope, intercept and ``r2``, or null where undefined."""
    slope = "try_divide(covariance, deviation_x * deviation_x)"
    return _moments(rows, x, y, by).selectExpr(
        *quote_identifiers(by),
        "n",
        f"{slope} AS slope",
        f"mean_y - {slope} * mean_x AS intercept",
        "pow(try_divide(covariance, deviation_x * deviation_y), 2) AS r2",
    )


def _moments(rows: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    points_df = drop_incomplete_rows(rows, [x, y]).selectExpr(
        *quote_identifiers(by), f"double({quoted(x)}) AS x", f"double({quoted(y)}) AS y"
    )
    return points_df.groupBy(*quote_identifiers(by)).agg(*aliased_columns(**_MOMENTS))
