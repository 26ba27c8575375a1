"""One-hot encoding and decoding for fixed sets of category codes."""

from collections.abc import Mapping, Sequence

from holdfast.functions.sql import case_when, literal
from holdfast.schema import indicator_name


def one_hot_encode(codes_by_column: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Build a 0/1 indicator expression for each declared code. Null and unknown values encode as all zeros."""
    return {
        indicator_name(column, code): f"int({column} <=> {literal(code)})"
        for column, codes in codes_by_column.items()
        for code in codes
    }


def one_hot_decode(column: str, codes: Sequence[str]) -> str:
    """Return the code with the largest indicator, breaking ties by declaration order."""
    names = [indicator_name(column, code) for code in codes]
    return case_when(
        (f"{name} = greatest({', '.join(names)})", literal(code))
        for name, code in zip(names, codes)
    )
