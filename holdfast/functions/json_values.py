"""Strict parsing of JSON bodies whose values may be of any type.

Parsing values as strings cannot distinguish `1` from `"1"`, or null from a missing key. The VARIANT type can,
but it rejects valid JSON with duplicate keys. So before parsing, every string (including keys) is prefixed
with a marker, and every null is replaced with a sentinel string.
"""

from collections.abc import Mapping

from holdfast.functions.sql import case_when, let, literal, quoted
from holdfast.functions.text import validate_number_text

_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"
_MARKER = "_"
_STRING_OR_NULL = r'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)|(null)(?!\s*+:)'


def build_record_schema(field_types: Mapping[str, str]) -> str:
    """Build the struct fields of a JSON object from a key-to-type mapping. A `string` field accepts any value."""
    return ", ".join(
        f"{quoted(_MARKER + key)}: {dtype}" for key, dtype in field_types.items()
    )


def field(record: str, key: str) -> str:
    """Return the value of a key in a parsed object, or null if the key is missing."""
    return f"{record}.{quoted(_MARKER + key)}"


def parse_json_object(body: str, fields: str) -> str:
    """Parse JSON into a struct of `document` and `well_formed` (true for a single object that matches the schema).

    Spark ignores trailing content after a top-level value, so the body is wrapped in an array and followed by a
    sentinel element. The wrapper's keys have no marker prefix, so the body cannot spoof them.
    """
    marked_json = (
        f"""regexp_replace({body}, {literal(_STRING_OR_NULL)}, '"$2{_MARKER}$1"')"""
    )
    wrapped_json = f"""concat('{{"items":[', {marked_json}, ',{{"last":true}}]}}')"""
    schema = literal(f"items array<struct<{fields}, last: boolean>>, error string")
    is_single_value = "(get(read.items, 1).last IS TRUE)"
    return let(
        f"named_struct('document', get(read.items, 0), 'well_formed', {is_single_value} AND read.error IS NULL)",
        read=f"from_json({wrapped_json}, {schema}, {_JSON_OPTIONS})",
    )


def is_null(value: str) -> str:
    """Check whether a JSON value is the literal null."""
    return f"({value} = 'null{_MARKER}')"


def text(value: str) -> str:
    """Return the contents of a JSON string, or null for any other type."""
    return f"if(startswith({value}, '{_MARKER}'), substr({value}, 2), NULL)"


def to_double(value: str) -> str:
    """Cast a JSON number, boolean or plain numeric string to a double. Anything else becomes null."""
    non_number_cases = [
        (
            f"startswith({value}, '{_MARKER}')",
            f"double({validate_number_text(text(value))})",
        ),
        (f"{value} IN ('true', 'false')", f"double({value} = 'true')"),
        (is_null(value), "NULL"),
    ]
    # The parser returns a number that overflows a double as a quoted infinity.
    return case_when(non_number_cases, f"""try_cast(btrim({value}, '"') AS double)""")
