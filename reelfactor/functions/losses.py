"""Squared and logistic training losses, with their label encodings and derivatives."""

from reelfactor.functions.numbers import double
from reelfactor.policy import LIKED_RATING_THRESHOLD

SQUARED = "mse"
LOGISTIC = "logloss"

# Clip probabilities to [eps, 1 - eps] so that a confidently wrong prediction has a finite loss.
PROBABILITY_EPSILON = 1e-12


def validate_loss(loss: str) -> None:
    if loss not in (SQUARED, LOGISTIC):
        raise ValueError(f"unknown loss {loss!r}; choose {SQUARED!r} or {LOGISTIC!r}")


def sigmoid(score: str) -> str:
    return f"(1D / (1D + exp(-({score}))))"


def signed_label(label: str) -> str:
    """Map label 0 to -1 and any other label to 1."""
    return f"if({label} = 0, -1, 1)"


def rating_target(loss: str, rating: str) -> str:
    """Return the training target: the rating for squared loss, else 1 if liked and -1 if not."""
    validate_loss(loss)
    return (
        rating
        if loss == SQUARED
        else f"if({rating} >= {LIKED_RATING_THRESHOLD}, 1D, -1D)"
    )


def example_loss(loss: str, score: str = "score", label: str = "label") -> str:
    """Compute the per-example squared error or log loss. Log loss expects labels of -1 or 1."""
    validate_loss(loss)
    if loss == SQUARED:
        return f"pow({score} - {label}, 2)"
    min_prob = double(PROBABILITY_EPSILON)
    max_prob = double(1 - PROBABILITY_EPSILON)
    clipped_prob = f"least(greatest({sigmoid(score)}, {min_prob}), {max_prob})"
    log_loss = f"-ln(if({label} > 0, {clipped_prob}, 1D - {clipped_prob}))"
    return f"if({score} IS NULL OR {label} IS NULL, NULL, {log_loss})"


def loss_derivative(loss: str, score: str = "score", label: str = "label") -> str:
    """Compute the derivative of the loss with respect to the score. Finite for any margin."""
    validate_loss(loss)
    if loss == SQUARED:
        return f"(2D * ({score} - {label}))"
    return f"(-{label} / (1D + exp({label} * {score})))"
