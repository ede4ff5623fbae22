"""Column expressions for classifier output arrays: logits, gradients and activation maps."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.reuse import bind


def all_finite(values: Column | str) -> Column:
    """Return true for a non-empty array with no null, NaN or infinite elements; otherwise false or null."""
    # array_contains returns null instead of false when there is no match and the array contains a null.
    has_no_missing = ~F.array_contains(values, math.nan)
    return (
        has_no_missing
        & (F.array_min(values) > -math.inf)
        & (F.array_max(values) < math.inf)
    )


def predicted_class(logits: Column | str) -> Column:
    """Return the zero-based argmax of the logits, breaking ties by lowest index."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def _shift_logits(logits: Column | str) -> Column:
    """Subtract the maximum logit to prevent overflow in ``exp``. This does not change the softmax."""
    return bind(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda logit: logit - max_logit),
    )


def _exp_sum(shifted: Column) -> Column:
    return F.aggregate(shifted, F.lit(0.0), lambda acc, logit: acc + F.exp(logit))


def log_softmax(logits: Column | str) -> Column:
    """Return the natural logarithm of each class probability."""

    def normalize(shifted: Column) -> Column:
        return bind(
            F.log(_exp_sum(shifted)),
            lambda log_sum_exp: F.transform(shifted, lambda logit: logit - log_sum_exp),
        )

    return bind(_shift_logits(logits), normalize)


def confidence(logits: Column | str) -> Column:
    """Return the softmax probability of the predicted class."""
    return 1 / _exp_sum(_shift_logits(logits))


def log_loss(logits: Column | str, label: Column | str) -> Column:
    """Return the negative log-likelihood of class ``label``. Accepts logits or log-probabilities."""
    return F.log(_exp_sum(_shift_logits(logits))) + (
        F.array_max(logits) - F.get(logits, label)
    )


def sign_perturb(
    values: Column | str,
    gradient: Column | str,
    epsilon: float,
    bounds: tuple[float, float],
    targeted: bool = False,
) -> Column:
    """Apply an FGSM step: add ``epsilon * sign(gradient)``, or subtract it if ``targeted``, and clip to ``bounds``."""
    step = -epsilon if targeted else epsilon
    low, high = (F.lit(float(bound)) for bound in bounds)
    return F.zip_with(
        values,
        gradient,
        lambda x, g: F.greatest(low, F.least(high, x + step * F.signum(g))),
    )


def scale_heatmap(heatmap: Column | str) -> Column:
    """Min-max scale a heatmap to integers from 0 to 255, rounding down. A constant heatmap becomes all zeros."""

    def min_max_scale(bounds: Column) -> Column:
        low = bounds["low"]
        value_range = bounds["high"] - bounds["low"]
        return F.transform(
            heatmap,
            lambda x: F.when(
                value_range > 0, F.floor((x - low) / value_range * 255).cast("int")
            ).otherwise(0),
        )

    return bind(
        F.struct(F.array_min(heatmap).alias("low"), F.array_max(heatmap).alias("high")),
        min_max_scale,
    )
