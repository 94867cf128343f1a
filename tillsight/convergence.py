"""Warnings for iterative model fits that reach the iteration limit."""

import warnings


class ConvergenceWarning(RuntimeWarning):
    """Warning issued when a model is returned without having converged."""


def warn_unconverged(model_name: str, max_iterations: int) -> None:
    message = f"{model_name} did not converge in {max_iterations} iterations; raise max_iterations"
    warnings.warn(message, ConvergenceWarning, stacklevel=3)
