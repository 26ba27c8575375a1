"""The gold layer: silver accounts enriched with derived features and one-hot indicators for modelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.encoding import one_hot_encode
from holdfast.functions.numeric import bucketize, round_to_hundredths, safe_divide
from holdfast.functions.sql import to_select_exprs, to_columns
from holdfast.operators.reshape import unpivot_columns, value_counts
from holdfast.plans.catalog import with_plan_columns
from holdfast.schema import (
    CATALOG_TYPES,
    ENCODED_CODES,
    GOLD_TYPES,
    TENURE_EDGES,
    TENURE_LEVELS,
)
from holdfast.session import run_concurrently
from holdfast.sources.storage import (
    TableCount,
    checkpoint_df,
    create_local_df,
    read_layer_table,
    replace_layer_table,
    write_reports,
)

DAYS_PER_MONTH = 30
INACTIVITY_THRESHOLD_DAYS = 30

# The ratio features normalize raw values: inactive days by tenure, and features used by those included in the plan.
DERIVED_FEATURE_EXPRS = {
    "inactivite_relative": round_to_hundredths(
        f"try_divide(derniere_connexion_jours, anciennete_mois * {DAYS_PER_MONTH}D)"
    ),
    "inactif_30j": f"if(derniere_connexion_jours >= {INACTIVITY_THRESHOLD_DAYS}, 1, 0)",
    "taux_fonctionnalites": round_to_hundredths(
        "try_divide(fonctionnalites_utilisees, double(fonctionnalites_incluses))"
    ),
    "niveau_anciennete": bucketize("anciennete_mois", TENURE_EDGES, TENURE_LEVELS),
}


def with_indicators(accounts_df: DataFrame) -> DataFrame:
    """Add one-hot indicators for the `ENCODED_CODES` columns present in the input."""
    codes_by_column = {
        name: codes
        for name, codes in ENCODED_CODES.items()
        if name in accounts_df.columns
    }
    return accounts_df.selectExpr(
        "*", *to_select_exprs(one_hot_encode(codes_by_column))
    )


def build_gold_accounts(accounts_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add four derived features and 47 indicators to silver accounts and drop the free-text note, without a shuffle."""
    derived_exprs = {
        name: f"try_cast({expression} AS {GOLD_TYPES[name]})"
        for name, expression in DERIVED_FEATURE_EXPRS.items()
    }
    enriched_df = with_plan_columns(accounts_df, catalog_df, "fonctionnalites_incluses")
    return with_indicators(
        enriched_df.selectExpr("*", *to_select_exprs(derived_exprs))
    ).selectExpr(*GOLD_TYPES)


def count_encoded_categories(accounts_df: DataFrame) -> DataFrame:
    """Count accounts per value of each encoded column, including unused declared codes and undeclared values."""
    values_df = unpivot_columns(
        accounts_df,
        {name: DERIVED_FEATURE_EXPRS.get(name, name) for name in ENCODED_CODES},
    )
    observed_df = checkpoint_df(value_counts(values_df)).selectExpr(
        "*", "false AS declared"
    )
    declared_rows = [
        (name, code, 0, True) for name, codes in ENCODED_CODES.items() for code in codes
    ]
    counts_df = (
        observed_df.union(
            create_local_df(accounts_df.sparkSession, declared_rows, observed_df.schema)
        )
        .groupBy("column_name", "value")
        .agg(*to_columns(declared="bool_or(declared)", account_count="sum(n)"))
    )
    totals_df = F.broadcast(
        observed_df.groupBy("column_name").agg(*to_columns(total="sum(n)"))
    )
    return counts_df.join(totals_df, "column_name", "left").selectExpr(
        "* EXCEPT (total)", "account_count / total AS share"
    )


def compute_derived_coverage(gold_df: DataFrame) -> DataFrame:
    """Compute the count and percentage of gold accounts with a non-null value for each derived feature."""
    counts_df = gold_df.selectExpr(
        "count(*) AS account_count",
        *to_select_exprs({name: f"count({name})" for name in DERIVED_FEATURE_EXPRS}),
    )
    coverage_expr = safe_divide("100 * computed", "account_count", 100)
    unpivoted_df = counts_df.unpivot(
        "account_count", list(DERIVED_FEATURE_EXPRS), "column_name", "computed"
    )
    return unpivoted_df.selectExpr(
        "column_name", "account_count", "computed", f"{coverage_expr} AS coverage_pct"
    )


def build_gold(
    accounts_df: DataFrame, catalog_df: DataFrame, root: str
) -> list[TableCount]:
    """Rebuild both gold tables under `root` from silver and overwrite the reports under `root`/reports/gold."""
    spark = accounts_df.sparkSession
    table_writers = {
        "accounts": lambda: replace_layer_table(
            build_gold_accounts(accounts_df, catalog_df),
            root,
            "gold",
            "accounts",
            GOLD_TYPES,
        ),
        "catalog": lambda: replace_layer_table(
            catalog_df, root, "gold", "catalog", CATALOG_TYPES
        ),
    }
    table_counts = run_concurrently(spark, table_writers)
    gold_df = read_layer_table(spark, root, "gold", "accounts", GOLD_TYPES)
    reports = {
        "encoded_categories": lambda: count_encoded_categories(gold_df),
        "derived_coverage": lambda: compute_derived_coverage(gold_df),
    }
    write_reports(spark, f"{root}/reports/gold", reports)
    return list(table_counts.values())
