"""Numeric expressions that follow the conventions shared by all reports."""

from collections.abc import Sequence
from itertools import pairwise

from holdfast.functions.sql import case_when, literal

# Report labels for a feature that increases or decreases the target.
RAISES, LOWERS = "augmente", "diminue"


def finite_or_null(value: str) -> str:
    """Cast a number to a double, replacing NaN and infinities with null."""
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def safe_divide(numerator: str, denominator: str, fallback: float) -> str:
    """Divide two values, returning `fallback` if the denominator is 0 or either operand is null."""
    return (
        f"coalesce(try_divide({numerator}, {denominator}), {literal(float(fallback))})"
    )


def round_to_hundredths(value: str) -> str:
    """Round a double half-even to two decimal places."""
    return f"(rint(({value}) * 100) / 100)"


def rounded_percent(part: str, total: str) -> str:
    """Compute a percentage rounded half-even. Returns null on division by zero or 64-bit overflow."""
    return f"try_cast(rint(try_divide({part}, {total}) * 100) AS bigint)"


def clip(value: str, low: float, high: float) -> str:
    """Clip a value to the range [low, high], preserving nulls."""
    return case_when(
        [(f"{value} < {low}", literal(low)), (f"{value} > {high}", literal(high))],
        value,
    )


def bucketize(value: str, edges: Sequence[float], labels: Sequence[str | int]) -> str:
    """Return the label of the right-closed bucket containing the value, or null if it is out of range."""
    return case_when(
        (f"{value} > {literal(low)} AND {value} <= {literal(high)}", literal(label))
        for (low, high), label in zip(pairwise(edges), labels, strict=True)
    )


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def effect_direction(effect: str) -> str:
    """Label a correlation or coefficient as increasing or decreasing the target."""
    return f"if({effect} > 0, '{RAISES}', '{LOWERS}')"


def evaluate_as_decimal(formula: str, **doubles: str) -> str:
    """Evaluate a formula over doubles using decimal arithmetic, to avoid floating-point rounding error.

    `formula` references its operands in braces. Falls back to double arithmetic if any operand does not
    round-trip through decimal(27,12).
    """
    decimals = {
        name: f"try_cast({value} AS decimal(27,12))" for name, value in doubles.items()
    }
    is_lossless = " AND ".join(
        f"double({decimals[name]}) = {value}" for name, value in doubles.items()
    )
    return f"if({is_lossless}, double({formula.format(**decimals)}), {formula.format(**doubles)})"
