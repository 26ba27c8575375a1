"""Clean raw exports: standardize categories, cast types, derive note sentiment and apply business rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import text
from holdfast.functions.numeric import safe_divide
from holdfast.functions.polarity import with_polarity
from holdfast.functions.sql import (
    to_select_exprs,
    case_when,
    literal_list,
    literal,
    to_columns,
)
from holdfast.operators import rules
from holdfast.operators.dedup import first_per_key
from holdfast.operators.reshape import unpivot_columns, remap_value_counts, value_counts
from holdfast.schema import (
    CATEGORY_CODES,
    CHURN,
    EXPORT_TYPES,
    HEALTH,
    KEY,
    NUMERIC_COLUMNS,
    SIGNUP_DATE,
    SILVER_TYPES,
    SOURCE_ORDER,
)
from holdfast.sources.storage import create_local_df

Vocabularies = Mapping[str, Mapping[str, str | bool]]

# Business rules in evaluation order, keyed by the column they validate.
BUSINESS_RULES = {
    KEY: rules.has_format(KEY, "CLI-[0-9]+"),
    "anciennete_mois": rules.in_range("anciennete_mois", 1, 36),
    "utilisateurs_actifs": rules.capped_by("utilisateurs_actifs", "sieges_souscrits"),
    "taux_adoption_pct": rules.in_range("taux_adoption_pct", 0, 100),
    "csat": rules.in_range("csat", 1, 5),
    HEALTH: rules.in_range(HEALTH, 0, 100),
    CHURN: rules.one_of(CHURN, (0, 1)),
}


def build_category_code_exprs(
    vocabularies: Vocabularies = CATEGORY_CODES,
) -> dict[str, str]:
    """Build expressions that map each categorical column to its codes."""
    return {
        name: text.category_code(name, codes) for name, codes in vocabularies.items()
    }


def build_cast_exprs(
    columns: Sequence[str] = (SIGNUP_DATE, *NUMERIC_COLUMNS)
) -> dict[str, str]:
    """Build expressions that cast export columns to their declared types."""
    return {name: text.cast_text(name, EXPORT_TYPES[name]) for name in columns}


def standardize_categories(
    exports_df: DataFrame, vocabularies: Vocabularies = CATEGORY_CODES
) -> DataFrame:
    """Return `row_id`, the category codes and `code_datacenter`, which has no vocabulary and is only trimmed."""
    return exports_df.selectExpr(
        "row_id",
        *to_select_exprs(
            build_category_code_exprs(vocabularies)
            | build_cast_exprs(["code_datacenter"])
        ),
    )


def deduplicate_exports(exports_df: DataFrame) -> DataFrame:
    """Keep the first row per raw client ID in source order, valid or not. `removed` counts the dropped duplicates."""
    return first_per_key(exports_df, KEY, SOURCE_ORDER)


def with_failed_rule(
    exports_df: DataFrame, business_rules: Mapping[str, str] = BUSINESS_RULES
) -> DataFrame:
    """Add `failed_rule`, the first business rule that each raw row violates."""
    return exports_df.selectExpr(
        "*", f"{rules.first_broken(business_rules)} AS failed_rule"
    )


def clean_exports(
    exports_df: DataFrame, vocabularies: Vocabularies = CATEGORY_CODES
) -> DataFrame:
    """Standardize and cast the export columns used in silver, and add `polarite_csm`.

    The key and any non-export columns pass through unchanged.
    """
    conversion_exprs = build_cast_exprs(
        [name for name in EXPORT_TYPES if name != KEY]
    ) | build_category_code_exprs(vocabularies)
    output_columns = [
        name
        for name in exports_df.columns
        if name in SILVER_TYPES or name not in EXPORT_TYPES
    ]
    column_exprs = {name: conversion_exprs.get(name, name) for name in output_columns}
    return with_polarity(exports_df).selectExpr(
        *to_select_exprs(column_exprs), "polarite_csm"
    )


def build_rule_funnel(
    checked_df: DataFrame, business_rules: Mapping[str, str] = BUSINESS_RULES
) -> DataFrame:
    """Count the rows removed by deduplication and then by each business rule.

    `checked_df` is the output of `deduplicate_exports` with `failed_rule` added.
    """
    failure_count_exprs = {
        name: f"count_if(failed_rule = {literal(name)})" for name in business_rules
    }
    return rules.funnel(
        checked_df,
        "sum(removed + 1)",
        {"deduplication": "sum(removed)", **failure_count_exprs},
    )


def count_raw_values(exports_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the raw values in each column, so that downstream reports parse each distinct value only once."""
    return value_counts(unpivot_columns(exports_df, columns))


def _is_parseable(vocabularies: Vocabularies) -> str:
    parse_exprs = {
        name: text.category_code("value", codes) for name, codes in vocabularies.items()
    }
    parse_exprs[SIGNUP_DATE] = text.date("value")
    branches = [
        (f"column_name = {literal(name)}", f"{parse_expr} IS NOT NULL")
        for name, parse_expr in parse_exprs.items()
    ]
    return case_when(branches, f"{text.extract_number_text('value')} IS NOT NULL")


def find_unknown_values(
    raw_counts_df: DataFrame, vocabularies: Vocabularies = CATEGORY_CODES
) -> DataFrame:
    """Return the category and date values, trimmed and lowercased, that cleaning converts to null."""
    candidates_df = raw_counts_df.filter(
        f"column_name IN ({literal_list([*vocabularies, SIGNUP_DATE])})"
    )
    unknown_value_expr = (
        f"if({_is_parseable(vocabularies)}, NULL, {text.normalize_text('value')})"
    )
    return remap_value_counts(candidates_df, unknown_value_expr).withColumnRenamed(
        "n", "row_count"
    )


def compute_conversion_coverage(
    raw_counts_df: DataFrame, vocabularies: Vocabularies = CATEGORY_CODES
) -> DataFrame:
    """Report, per column, how many non-blank values convert successfully and how many are rounded to integers."""
    integer_columns = literal_list(
        name for name in NUMERIC_COLUMNS if EXPORT_TYPES[name] == "int"
    )
    needs_rounding = f"column_name IN ({integer_columns}) AND {text.extract_number_text('value')} RLIKE '[.]0*[1-9]'"
    counts_df = raw_counts_df.selectExpr(
        "column_name",
        f"if({text.is_blank('value')}, 0, n) AS present",
        f"if({_is_parseable(vocabularies)}, n, 0) AS converted",
        f"if({needs_rounding}, n, 0) AS rounded",
    )
    zero_count_rows = [
        (name, 0, 0, 0) for name in (*vocabularies, SIGNUP_DATE, *NUMERIC_COLUMNS)
    ]
    return (
        counts_df.union(
            create_local_df(
                raw_counts_df.sparkSession, zero_count_rows, counts_df.schema
            )
        )
        .groupBy("column_name")
        .agg(*(F.sum(name).alias(name) for name in ("present", "converted", "rounded")))
        .select(
            "column_name",
            "present",
            "converted",
            *to_columns(
                coverage_pct=safe_divide("100 * converted", "present", 100),
                complete="converted = present",
            ),
            "rounded",
        )
    )
