"""Cleaning and lookups for the plan pricing catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import text
from holdfast.functions.sql import to_select_exprs
from holdfast.operators.dedup import first_per_key
from holdfast.plans import cleaning
from holdfast.schema import CATALOG_TYPES, CATEGORY_CODES, YES_NO

PRICE = "prix_mensuel_par_siege_eur"
VOCABULARIES = {"plan": CATEGORY_CODES["plan"], "support_dedie": YES_NO}


def clean_catalog(bronze_df: DataFrame) -> DataFrame:
    """Cast the catalog columns, drop unknown plans and deduplicate by plan, keeping the entire first-loaded row."""
    column_exprs = {
        name: text.cast_text(name, data_type)
        for name, data_type in CATALOG_TYPES.items()
    }
    column_exprs |= cleaning.build_category_code_exprs(VOCABULARIES)
    known_plans_df = bronze_df.selectExpr(
        "row_id", *to_select_exprs(column_exprs)
    ).filter("plan IS NOT NULL")
    return first_per_key(known_plans_df, "plan", ["row_id"]).select(*CATALOG_TYPES)


def find_unknown_catalog_values(bronze_df: DataFrame) -> DataFrame:
    """Return the catalog's plan names and yes/no values that are missing from `VOCABULARIES`."""
    return cleaning.find_unknown_values(
        cleaning.count_raw_values(bronze_df, list(VOCABULARIES)), VOCABULARIES
    )


def with_plan_columns(df: DataFrame, catalog_df: DataFrame, *columns: str) -> DataFrame:
    """Left-join catalog columns on `plan`. The clean catalog has at most one row per declared code, so it is broadcast."""
    return df.join(F.broadcast(catalog_df.select("plan", *columns)), "plan", "left")
