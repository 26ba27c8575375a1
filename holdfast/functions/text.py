"""Lenient parsers for manually entered text. Unparseable values become null instead of failing the job."""

from collections.abc import Mapping

from holdfast.functions.sql import case_when, literal, lookup

# The characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# An optional sign followed by digits with at most one decimal point.
PLAIN_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"

# Date formats found in exports, each mapped to the regex that detects it.
DATE_FORMATS = {
    "yyyy-M-d": r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z",
    "d/M/yyyy": r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z",
    "d MMM yyyy": r"\A[0-9]{1,2} [A-Za-z]{3} (?!0000)[0-9]{4}\z",
}


def _strip_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def is_blank(text: str) -> str:
    """Check whether text is null, empty or only whitespace."""
    return f"({text} IS NULL OR trim(LEADING {literal(WHITE_SPACE)} FROM {text}) = '')"


def trim_to_null(text: str) -> str:
    """Trim leading and trailing whitespace, returning null if the text is blank."""
    return f"nullif({_strip_whitespace(text)}, '')"


def normalize_text(text: str) -> str:
    """Trim and lowercase text, returning null if it is blank."""
    return f"lower({trim_to_null(text)})"


def category_code(text: str, codes: Mapping[str, str | bool]) -> str:
    """Map text to its category code, ignoring case and surrounding whitespace. Unknown values become null."""
    return lookup(f"lower({_strip_whitespace(text)})", codes)


def validate_number_text(text: str) -> str:
    """Return the text if it is a plain number with no comma, unit or padding, otherwise null."""
    return f"regexp_substr({text}, {literal(PLAIN_NUMBER)})"


def extract_number_text(text: str) -> str:
    """Extract a plain number from text such as `7,5 h`, dropping units and treating a comma as the decimal point.

    Most values are just digits with at most one separator and take a fast path that skips both regexes. The regexes
    are wrapped in a lambda so Spark does not inline them, which for a dozen columns makes a method too large to JIT.
    """
    is_simple = f"btrim({text}, '0123456789') IN ('', '.', ',') AND {text} NOT IN ('', '.', ',')"
    regex_fallback = validate_number_text(
        "replace(regexp_replace(raw, '[^0-9,.+-]+', ''), ',', '.')"
    )
    return f"if({is_simple}, replace({text}, ',', '.'), transform(array({text}), raw -> {regex_fallback})[0])"


def number(text: str) -> str:
    """Parse numeric text as a double, without rounding."""
    return f"double({extract_number_text(text)})"


def truncate_to_integer(number_text: str) -> str:
    """Truncate a plain numeric string toward zero without precision loss. Returns null on 64-bit overflow."""
    return f"try_cast(substring_index(regexp_replace({number_text}, '^[+-]?[.]', '0.'), '.', 1) AS bigint)"


def date(text: str) -> str:
    """Parse a date in any of `DATE_FORMATS`. Other formats and invalid dates become null."""
    trimmed = _strip_whitespace(text)
    return case_when(
        (
            f"{trimmed} RLIKE {literal(regex)}",
            f"try_to_date({trimmed}, {literal(date_format)})",
        )
        for date_format, regex in DATE_FORMATS.items()
    )


def cast_text(text: str, dtype: str) -> str:
    """Cast text to `dtype`. Integers round half-even, decimals round half away from zero, and overflow gives null."""
    if dtype == "string":
        return trim_to_null(text)
    if dtype == "date":
        return date(text)
    if dtype == "int":
        return f"try_cast(rint({number(text)}) AS int)"
    return f"try_cast({extract_number_text(text)} AS {dtype})"
