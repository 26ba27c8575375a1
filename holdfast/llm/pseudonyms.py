"""Format-preserving pseudonymisation of PII in pure Spark SQL.

Each value is encoded as mixed-radix digits, and a keyed Feistel network permutes the domain defined by those
radices. Equal values therefore map to the same pseudonym in every document, distinct values map to distinct
pseudonyms, and no lookup table is built or shuffled. As with any random permutation, a value maps to itself
with probability 1/N, where N is the number of values in its format.
"""

import hashlib
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import case_when, let, literal_list, literal

FEISTEL_ROUNDS = 10


class PiiFormat(NamedTuple):
    """A PII type. `pattern` is a regex, and the other fields are SQL expressions over the matched text `value`.

    `places` encodes the value as an array of (digit, radix), and `written` formats `digits` back into text.
    """

    pattern: str
    valid: str
    places: str
    written: str


def _digit_struct(digit: str, radix: str | int) -> str:
    return f"named_struct('digit', int({digit}), 'radix', {radix})"


def _extract_matches(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def _replace_matches(text: str, pattern: str, replacements: str) -> str:
    """Build SQL that replaces each match of `pattern` in `text` with the corresponding element of `replacements`."""
    parts = f"zip_with(split({text}, {literal(pattern)}), {replacements}, (gap, part) -> concat_ws('', gap, part))"
    return f"concat_ws('', {parts})"


_ALPHANUMERIC = "[0-9A-Za-z]"
_ALPHABET_START = (
    "ascii(CASE WHEN c <= '9' THEN '0' WHEN c <= 'Z' THEN 'A' ELSE 'a' END)"
)


def _alphanumeric_format(
    pattern: str, valid_expr: str = "true", head: str = "", tail: str = ""
) -> PiiFormat:
    """Build a format that preserves character class and case. Text matching `head` or `tail` is left unchanged."""
    parts_pattern = literal(f"^({head})(.*?)({tail})$")
    prefix, body, suffix = (
        f"regexp_extract(value, {parts_pattern}, {group})" for group in (1, 2, 3)
    )
    characters = _extract_matches(body, _ALPHANUMERIC)
    digit_struct = _digit_struct(
        f"ascii(c) - {_ALPHABET_START}", "IF(c <= '9', 10, 26)"
    )
    new_body = _replace_matches(
        body,
        _ALPHANUMERIC,
        f"zip_with({characters}, digits, (c, d) -> char({_ALPHABET_START} + d))",
    )
    return PiiFormat(
        pattern,
        valid_expr,
        f"transform({characters}, c -> {digit_struct})",
        f"concat({prefix}, {new_body}, {suffix})",
    )


_DIGITS = f"CAST({_extract_matches('value', '[0-9]')} AS array<int>)"
_DIGIT_GROUPS = _extract_matches("value", "[0-9]+")


def _luhn_remainder(digits: str) -> str:
    weighted = f"transform(reverse({digits}), (d, i) -> IF(i % 2 = 0, d, 2 * d - IF(d > 4, 9, 0)))"
    return f"aggregate({weighted}, 0, (a, b) -> a + b) % 10"


def _card_format() -> PiiFormat:
    """Build the payment card format, preserving the leading network digit and recomputing the Luhn check digit."""
    with_check_digit = f"array_append(account, (10 - {_luhn_remainder('array_append(account, 0)')}) % 10)"
    card_number = let(with_check_digit, account=f"array_prepend(digits, {_DIGITS}[0])")
    return PiiFormat(
        r"\d{16}|\d{4}(?:[ -]\d{4}){3}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        f"{_luhn_remainder(_DIGITS)} = 0",
        f"transform(slice({_DIGITS}, 2, size({_DIGITS}) - 2), d -> {_digit_struct('d', 10)})",
        _replace_matches("value", "[0-9]", f"CAST({card_number} AS array<string>)"),
    )


def _iban_remainder(iban: str) -> str:
    characters = _extract_matches(
        f"substr({iban}, 5) || left({iban}, 4)", _ALPHANUMERIC
    )
    return f"aggregate({characters}, 0, (r, c) -> IF(c <= '9', 10 * r + ascii(c) - 48, 100 * r + ascii(c) - 55) % 97)"


def _iban_format() -> PiiFormat:
    """Build the IBAN format, preserving the country code and recomputing the check digits."""
    pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2}(?: (?![A-Z]{4})[A-Z\d]{4}){0,5}(?: \d{1,3})?)"
    base_format = _alphanumeric_format(
        pattern, f"length(value) >= 15 AND {_iban_remainder('value')} = 1", head=".{4}"
    )
    check_digits = "98 - " + _iban_remainder("overlay(iban, '00', 3)")
    return base_format._replace(
        written=let(
            f"overlay(iban, lpad(string({check_digits}), 2, '0'), 3)",
            iban=base_format.written,
        )
    )


def _social_security_format() -> PiiFormat:
    """Build the SSN format: area 1 to 899 (excluding 666), group 1 to 99 and serial 1 to 9999."""
    area, group, serial = (f"int({_DIGIT_GROUPS}[{index}])" for index in range(3))
    digit_structs = (
        _digit_struct(f"{area} - IF({area} > 666, 2, 1)", 898),
        _digit_struct(f"{group} - 1", 99),
        _digit_struct(f"{serial} - 1", 9999),
    )
    return PiiFormat(
        r"\d{3}-\d\d-\d{4}",
        f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        f"array({', '.join(digit_structs)})",
        "format_string('%03d-%02d-%04d', digits[0] + IF(digits[0] < 665, 1, 2), digits[1] + 1, digits[2] + 1)",
    )


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 address format, preserving the number of digits in each octet."""
    min_value = "array(0, 10, 100)[length(int(octet)) - 1]"
    radix = "array(10, 90, 156)[length(int(octet)) - 1]"
    octets = f"zip_with({_DIGIT_GROUPS}, digits, (octet, d) -> lpad(string({min_value} + d), length(octet), '0'))"
    return PiiFormat(
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        f"forall({_DIGIT_GROUPS}, octet -> int(octet) <= 255)",
        f"transform({_DIGIT_GROUPS}, octet -> {_digit_struct(f'int(octet) - {min_value}', radix)})",
        f"concat_ws('.', {octets})",
    )


MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in MONTHS]
_MONTH_STYLES = {
    f"(?:{'|'.join(MONTHS)})": "MMMM",
    f"(?:{'|'.join(_SHORT_MONTHS)})": "MMM",
}

# Supported date formats as (regex, Spark datetime pattern) pairs. The first to yield a valid date is used.
DATE_STYLES = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    (r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    (r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    (r"\d\d-\d\d-\d{4}", "dd-MM-yyyy"),
    (r"\d\d-\d\d-\d{4}", "MM-dd-yyyy"),
    *(
        (rf"0\d {month_regex} \d{{4}}", f"dd {month_format} yyyy")
        for month_regex, month_format in _MONTH_STYLES.items()
    ),
    *(
        (rf"\d\d? {month_regex} \d{{4}}", f"d {month_format} yyyy")
        for month_regex, month_format in _MONTH_STYLES.items()
    ),
    *(
        (rf"{month_regex} \d\d?, \d{{4}}", f"{month_format} d, yyyy")
        for month_regex, month_format in _MONTH_STYLES.items()
    ),
)


def _parse_date(date_format: str) -> str:
    """Build SQL that parses `value` using `date_format`, returning null for an invalid date."""
    fields = _extract_matches("value", r"\w+")
    parts = {
        part: f"{fields}[{index}]"
        for index, part in enumerate(sorted("yMd", key=date_format.index))
    }
    if "MMM" in date_format:
        parts["M"] = (
            f"string(array_position(array({literal_list(_SHORT_MONTHS)}), left({parts['M']}, 3)))"
        )
    return f"try_cast(concat_ws('-', {parts['y']}, {parts['M']}, {parts['d']}) AS date)"


def _date_format() -> PiiFormat:
    """Build the date format, which permutes the 17 * 4,297 days from 1900 to 2099 regardless of notation."""
    min_date = "DATE '1900-01-01'"
    permuted_date = "date_add(DATE '1900-01-01', 4297 * digits[0] + digits[1])"
    parse_cases, format_cases = [], []
    for pattern, date_format in DATE_STYLES:
        matches_format = f"value RLIKE {literal(f'^{pattern}$')} AND {_parse_date(date_format)} IS NOT NULL"
        parse_cases.append((matches_format, _parse_date(date_format)))
        format_cases.append(
            (matches_format, f"date_format({permuted_date}, {literal(date_format)})")
        )
    digit_structs = (
        f"array({_digit_struct('n DIV 4297', 17)}, {_digit_struct('n % 4297', 4297)})"
    )
    return PiiFormat(
        # The lookahead rejects most words without trying every date pattern.
        rf"(?=[\dA-Z])(?:{'|'.join(dict(DATE_STYLES))})",
        f"year({case_when(parse_cases)}) BETWEEN 1900 AND 2099",
        let(digit_structs, n=f"datediff({case_when(parse_cases)}, {min_date})"),
        case_when(format_cases),
    )


_EMAIL = r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d-]{1,63}+(?:\.[\p{L}\d-]{1,63}){1,8}"
_SECRET_NAME = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)(?: ?= ?["']?|["']?: ?["'])"""
)

# If several patterns match at the same position, the first one listed takes precedence.
FORMATS = {
    "email": _alphanumeric_format(_EMAIL, tail="@.*"),
    "card": _card_format(),
    "iban": _iban_format(),
    "social_security": _social_security_format(),
    "ip_address": _ip_address_format(),
    "date": _date_format(),
    "phone": _alphanumeric_format(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        head=r"\+[17]|\+(?:\D*\d){3}|",
    ),
    "credential": _alphanumeric_format(
        rf"AKIA[A-Z\d]{{16}}|{_SECRET_NAME}[\w+/-]{{8,512}}",
        head=f"AKIA|{_SECRET_NAME}",
    ),
}


def feistel_permute(digit_structs: str, tweak: str, key: str) -> str:
    """Build SQL that applies a Feistel network to an array of (digit, radix) and returns the resulting digits.

    Each round adds a keyed hash of one half to the digits of the other half, modulo their radices.
    """
    key_digest = literal(hashlib.sha256(key.encode()).hexdigest())
    seed = f"sha2(concat_ws('|', {key_digest}, {tweak}, turn, to_json({digit_structs}.radix), to_json(resting)), 256)"
    shift = "bigint(conv(left(sha2(concat(seed, i), 256), 15), 16, 10))"
    next_state = f"transform(state, (d, i) -> IF(i % 2 = turn % 2, int((d + {shift}) % {digit_structs}[i].radix), d))"
    round_expr = let(
        next_state, resting="filter(state, (d, i) -> i % 2 != turn % 2)", seed=seed
    )
    return f"aggregate(sequence(1, {FEISTEL_ROUNDS}), {digit_structs}.digit, (state, turn) -> {round_expr})"


def _pseudonymise_value(key: str, formats: Mapping[str, PiiFormat]) -> str:
    """Build SQL that returns the pseudonym for `value`, or null if it is not valid in any format."""
    pii_type = case_when(
        (
            f"IF(value RLIKE {literal(f'^(?:{fmt.pattern})$')}, {fmt.valid}, false)",
            literal(name),
        )
        for name, fmt in formats.items()
    )
    digit_structs = case_when(
        (f"kind = {literal(name)}", fmt.places) for name, fmt in formats.items()
    )
    formatted = case_when(
        (f"kind = {literal(name)}", fmt.written) for name, fmt in formats.items()
    )
    return let(
        formatted,
        kind=pii_type,
        places=digit_structs,
        digits=feistel_permute("places", "kind", key),
    )


def _pseudonymise_text(key: str, formats: Mapping[str, PiiFormat]) -> str:
    """Build SQL for a struct of the pseudonymised `text` column and the number of replacements."""
    # A match must not be adjacent to a letter or digit, except that a date may be followed by a time component.
    candidate_pattern = rf"(?<![A-Za-z\d])(?:{'|'.join(fmt.pattern for fmt in formats.values())})(?=T\d\d:|[^A-Za-z\d]|$)"
    replaced_text = _replace_matches(
        "original",
        candidate_pattern,
        "zip_with(pseudonyms, found, (a, b) -> coalesce(a, b))",
    )
    return let(
        f"named_struct('text', IF(n > 0, {replaced_text}, original), 'n_pseudonyms', n)",
        original="CAST(text AS string)",
        found=_extract_matches("coalesce(original, '')", candidate_pattern),
        pseudonyms=f"transform(found, value -> {_pseudonymise_value(key, formats)})",
        n="bigint(size(array_compact(pseudonyms)))",
    )


def pseudonymise_texts(
    documents: DataFrame, key: str, formats: Mapping[str, PiiFormat] = FORMATS
) -> DataFrame:
    """Return `doc_id`, the pseudonymised `text` and `n_pseudonyms` for each row of `documents`, including duplicates.

    Only values that pass their format's validation are replaced, and their pseudonyms are also valid. A null
    text stays null, with no replacements. Null ids are passed through. Pseudonyms preserve the length of the
    original value, except for dates written without leading zeros or with a month name.

    Anyone with `key` or access to the query plan can reverse the pseudonyms, so restrict access to the event log.
    """
    return documents.selectExpr(
        "doc_id", f"inline(array({_pseudonymise_text(key, formats)}))"
    )


def pseudonymise(
    documents: DataFrame, key: str, formats: Mapping[str, PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymise the `text` column as in `pseudonymise_texts`, preserving all rows and other columns."""
    return documents.withColumn(
        "text", F.expr(f"{_pseudonymise_text(key, formats)}.text")
    )
