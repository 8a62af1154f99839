"""Errors raised by model fits."""


class SingularDesignError(ValueError):
    """The design matrix does not have full column rank (collinear features)."""


class SeparationError(ValueError):
    """A logistic fit has fitted probabilities of exactly 0 or 1: no finite optimum."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge within its iteration budget."""


class UnsettledSystemError(RuntimeError):
    """The solution of a linear system did not settle within the given number of passes."""
