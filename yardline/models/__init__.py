"""Statistical fits whose every pass over rows is a Spark aggregate.

Only summaries such as a p x p cross-product matrix, a histogram of counts or
a table of group sizes reach the driver, where a small dense solve finishes
the step.
"""

from yardline.models.errors import ConvergenceError, SeparationError, SingularDesignError

__all__ = ["ConvergenceError", "SeparationError", "SingularDesignError"]
