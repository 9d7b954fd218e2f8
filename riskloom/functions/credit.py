"""Credit risk SQL expressions shared by batch features, reports and streaming jobs."""

from riskloom.functions.sql import finite_or_null, literal
from riskloom.lending import DAYS_PER_YEAR

# Inclusive upper bound of each age group. Ages below 1 or above 100 have no group.
AGE_GROUPS = {
    "18-25": 25,
    "26-35": 35,
    "36-45": 45,
    "46-55": 55,
    "56-65": 65,
    "65+": 100,
}

# Decision thresholds on the probability of default; both boundary values go to manual review.
APPROVE_BELOW = 0.05
REJECT_ABOVE = 0.15

# A probability strictly above this predicts a default.
DEFAULT_THRESHOLD = 0.5


def years_since(day_offset: str) -> str:
    """Convert a day offset (negative for past dates) to elapsed years."""
    return f"(0D - {day_offset}) / {literal(DAYS_PER_YEAR)}"


def age_group(age: str) -> str:
    """Map an age in whole years to its age group."""
    when_clauses = " ".join(
        f"WHEN {age} <= {max_age} THEN '{name}'" for name, max_age in AGE_GROUPS.items()
    )
    return f"CASE WHEN {age} <= 0 THEN NULL {when_clauses} END"


def predicts_default(probability: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Check whether the probability of default exceeds the threshold; null if it is missing."""
    return f"({finite_or_null(probability)} > {literal(threshold)})"


def decision(
    probability: str,
    approve_below: float = APPROVE_BELOW,
    reject_above: float = REJECT_ABOVE,
) -> str:
    """Map a probability of default to a credit decision, or 'Unscored' if it is missing."""
    return f"""
        CASE WHEN {finite_or_null(probability)} IS NULL THEN 'Unscored'
             WHEN {probability} < {literal(approve_below)} THEN 'Auto-Approve'
             WHEN {probability} <= {literal(reject_above)} THEN 'Manual Review'
             ELSE 'Reject' END"""


def log_odds_to_probability(log_odds: str) -> str:
    """Convert log-odds to a probability with the logistic function."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def apply_prior_correction(probability: str, default_odds: float) -> str:
    """Correct for class balancing by multiplying the odds by the population's odds of default.

    A model trained with balanced class weights assumes a 50% default rate, so
    the decision policy would reject nearly everyone on its raw output.
    """
    scaled = f"{probability} * {literal(default_odds)}"
    return f"({scaled} / ({scaled} + (1D - {probability})))"
