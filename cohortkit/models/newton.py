"""Newton solver that updates logistic regression coefficients from each pass's aggregated derivatives."""

from collections import deque

import numpy as np

# Newton's method converges quadratically. After a step whose predicted decrease in summed loss is
# below this tolerance, the weights lie within a thousandth of a standard error of the optimum.
_STEP_TOLERANCE = 1e-3
# With a partial Hessian, convergence is only linear, so a tighter tolerance is needed.
_WIDE_STEP_TOLERANCE = 1e-9
_MIN_UNEXPLAINED_FRACTION = 0.4
_HISTORY_SIZE = 30


class NewtonSearch:
    """Minimises ``summed log loss + |weights|^2 / 2c``, halving any step that increases the objective.

    The Hessian is exact for the first ``dense`` coefficients, ending with the unpenalised intercept,
    and for the next ``coupled`` indicators, which belong to one column. For the other coefficients
    only its diagonal is known, and the rest is approximated from earlier steps as in L-BFGS
    (Nocedal 1980).
    """

    def __init__(self, dense: int, width: int, c: float, coupled: int = 0) -> None:
        self.dense = dense
        self.width = width
        self.coupled = coupled
        self.penalty = np.where(np.arange(width) == dense - 1, 0, 1 / c)
        self.coefficients = np.zeros(width)
        self.done = False
        self._accepted = self.coefficients
        self._objective = np.inf
        self._gradient = None
        self._history = deque(maxlen=_HISTORY_SIZE if width > dense + coupled else 0)
        self._sizes = [
            1,
            width,
            width - dense,
            dense * (dense + 1) // 2,
            dense * coupled,
        ]

    @property
    def derivatives_size(self) -> int:
        """Total length of the packed loss, gradient and Hessian (diagonal, dense triangle, cross terms)."""
        return sum(self._sizes)

    def advance(self, derivatives: np.ndarray) -> None:
        (loss,), loss_gradient, diagonal, triangle, cross = np.split(
            derivatives, np.cumsum(self._sizes)[:-1]
        )
        if loss == 0 and self._gradient is None:
            raise ValueError("There are no rows to learn a logistic model from")
        objective = loss + self.penalty @ self.coefficients**2 / 2
        if objective > self._objective * (1 + 1e-12):
            self.coefficients = (self.coefficients + self._accepted) / 2
            return
        gradient = loss_gradient + self.penalty * self.coefficients
        if self._gradient is not None:
            self._history.append(
                (self.coefficients - self._accepted, gradient - self._gradient)
            )
        step = self._step(
            gradient, triangle, diagonal, cross.reshape(self.dense, self.coupled)
        )
        has_exact_hessian = self.width == self.dense + self.coupled
        tolerance = (
            _STEP_TOLERANCE
            if self.width == self.dense
            else _WIDE_STEP_TOLERANCE * np.sqrt(1 + loss)
        )
        self.done = step @ gradient < tolerance
        if has_exact_hessian and self._gradient is None and not self.done:
            # The step from zero is a least-squares fit. Dividing it by the unexplained variance fraction
            # gives the linear discriminant (Haggstrom 1983), which is much closer to the optimum.
            n_rows = loss / np.log(2)
            step /= max(1 - step @ gradient / n_rows, _MIN_UNEXPLAINED_FRACTION)
        self._accepted, self._objective, self._gradient = (
            self.coefficients,
            objective,
            gradient,
        )
        self.coefficients = self.coefficients - step

    def _step(
        self,
        gradient: np.ndarray,
        triangle: np.ndarray,
        diagonal: np.ndarray,
        cross: np.ndarray,
    ) -> np.ndarray:
        rhs, alphas = gradient.copy(), []
        for coef_delta, grad_delta in reversed(self._history):
            alphas.append(coef_delta @ rhs / (coef_delta @ grad_delta))
            rhs -= alphas[-1] * grad_delta

        dense_penalty, wide_penalty = np.split(self.penalty + 1e-12, [self.dense])
        hessian = np.diag(dense_penalty)
        hessian[np.tril_indices(self.dense)] += triangle
        hessian += np.tril(hessian, -1).T
        scale = np.sqrt(np.diag(hessian))
        # The coupled indicators' block is diagonal, so eliminate them using the Schur complement.
        diagonal = diagonal + wide_penalty
        coupled_slice = slice(self.dense, self.dense + self.coupled)
        multipliers = cross / diagonal[: self.coupled]
        hessian -= multipliers @ cross.T
        reduced_rhs = rhs[: self.dense] - multipliers @ rhs[coupled_slice]
        dense_step = (
            np.linalg.solve(hessian / np.outer(scale, scale), reduced_rhs / scale)
            / scale
        )
        step = np.append(dense_step, rhs[self.dense :] / diagonal)
        step[coupled_slice] -= dense_step @ multipliers

        for (coef_delta, grad_delta), alpha in zip(
            self._history, reversed(alphas), strict=True
        ):
            step += (alpha - grad_delta @ step / (coef_delta @ grad_delta)) * coef_delta
        return step
