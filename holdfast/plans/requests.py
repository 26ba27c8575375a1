"""JSON request body parsing for single feature rows and whole populations."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions import json_values
from holdfast.functions.encoding import one_hot_decode
from holdfast.functions.numeric import clip, finite_or_null, round_to_hundredths
from holdfast.functions.sql import to_select_exprs, case_when, to_columns
from holdfast.plans.catalog import PRICE, with_plan_columns
from holdfast.plans.gold import DERIVED_FEATURE_EXPRS
from holdfast.schema import ENCODED_CODES, REVENUE, get_indicator_names

log = logging.getLogger(__name__)

_DATA_FIELD_EXPR = json_values.field("document", "data")


def _raw_values_expr(record_expr: str, features: Sequence[str]) -> str:
    return (
        f"array({', '.join(json_values.field(record_expr, name) for name in features)})"
    )


def _numeric_values_expr(array_expr: str) -> str:
    return f"transform({array_expr}, item -> {json_values.to_double('item')})"


def _build_record_schema(features: Sequence[str]) -> str:
    return (
        f"struct<{json_values.build_record_schema(dict.fromkeys(features, 'string'))}>"
    )


def _with_parsed_body(requests_df: DataFrame, field_types: dict[str, str]) -> DataFrame:
    # Use a generator so the body is parsed once; in a plain projection, each filter on it would parse it again.
    parse_expr = json_values.parse_json_object(
        "body", json_values.build_record_schema(field_types)
    )
    return requests_df.selectExpr("* EXCEPT (body)", f"inline(array({parse_expr}))")


def build_feature_exprs(features: Sequence[str]) -> list[str]:
    """Build select expressions that expand the `numbers` array into one column per feature."""
    return to_select_exprs(
        {
            name: finite_or_null(f"numbers[{index}]")
            for index, name in enumerate(features)
        }
    )


def parse_prediction_requests(
    requests_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace the `body` column of prediction requests with its parsed fields.

    Adds `model` (null unless a string), `has_data`, and two arrays in `features` order: `sent` (the
    raw JSON values, null for a missing key) and `numbers` (the values as doubles, null unless numeric).
    """
    parsed_df = _with_parsed_body(
        requests_df, {"model": "string", "data": _build_record_schema(features)}
    )
    return parsed_df.selectExpr(
        "* EXCEPT (document, well_formed)",
        f"{json_values.text(json_values.field('document', 'model'))} AS model",
        f"well_formed AND {_DATA_FIELD_EXPR} IS NOT NULL AS has_data",
        f"{_raw_values_expr(_DATA_FIELD_EXPR, features)} AS sent",
    ).selectExpr("*", f"explode(array({_numeric_values_expr('sent')})) AS numbers")


def parse_drift_requests(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse each drift request into its `request_id` and either a `refusal` reason or `records` as numeric arrays."""
    parsed_df = _with_parsed_body(
        requests_df, {"data": f"array<{_build_record_schema(features)}>"}
    )
    refusal_expr = case_when(
        [
            ("document IS NULL", "'not_a_json_object'"),
            (
                f"{_DATA_FIELD_EXPR} IS NULL OR exists({_DATA_FIELD_EXPR}, item -> item IS NULL)",
                "'not_a_list_of_records'",
            ),
            ("NOT well_formed", "'not_a_json_object'"),
            (f"size({_DATA_FIELD_EXPR}) = 0", "'no_records'"),
        ]
    )
    records_expr = f"transform({_DATA_FIELD_EXPR}, record -> {_numeric_values_expr(_raw_values_expr('record', features))})"
    return parsed_df.selectExpr("*", f"{refusal_expr} AS refusal").selectExpr(
        "request_id", "refusal", f"if(refusal IS NULL, {records_expr}, NULL) AS records"
    )


def explode_populations(populations: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode `parse_drift_requests` output into one row per record, with its `position` and one column per feature."""
    records = populations.selectExpr(
        "request_id", "posexplode(coalesce(records, array())) AS (index, numbers)"
    )
    return records.selectExpr(
        "request_id", "index + 1 AS position", *build_feature_exprs(features)
    )


def report_refusals(populations: DataFrame, path: str) -> None:
    """Write rejected requests and their reasons to `path`, and log a warning with the count for each reason."""
    rejected_df = populations.filter("refusal IS NOT NULL").select(
        "request_id", "refusal"
    )
    rejected_df.write.parquet(path, mode="overwrite")
    for reason, count in (
        rejected_df.groupBy("refusal").agg(*to_columns(requests="count(*)")).collect()
    ):
        log.warning(
            "%d requests were refused as %s; they are listed in %s", count, reason, path
        )


def recompute_features(requests_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clip the inputs of manually edited feature rows and recompute derived features with the gold layer formulas."""
    passthrough_columns = [
        "sieges_souscrits",
        "fonctionnalites_utilisees",
        "derniere_connexion_jours",
    ]
    input_columns = [
        "anciennete_mois",
        "utilisateurs_actifs",
        *passthrough_columns,
        *get_indicator_names(["plan"]),
    ]
    input_exprs = {
        "plan": one_hot_decode("plan", ENCODED_CODES["plan"]),
        "anciennete_mois": clip("anciennete_mois", 1.0, 36.0),
        "utilisateurs_actifs": "least(utilisateurs_actifs, sieges_souscrits)",
    }
    derived_exprs = {
        "taux_adoption_pct": round_to_hundredths(
            "try_divide(utilisateurs_actifs, sieges_souscrits) * 100"
        ),
        REVENUE: round_to_hundredths(f"sieges_souscrits * double({PRICE})"),
        **{
            name: DERIVED_FEATURE_EXPRS[name]
            for name in ("inactivite_relative", "taux_fonctionnalites")
        },
        **{
            name: DERIVED_FEATURE_EXPRS[name]
            for name in ("inactif_30j", "niveau_anciennete")
        },
    }
    inputs_df = (
        parse_prediction_requests(requests_df, input_columns)
        .filter("has_data")
        .selectExpr("request_id", *build_feature_exprs(input_columns))
        .dropna()
        .selectExpr("request_id", *passthrough_columns, *to_select_exprs(input_exprs))
        .distinct()
    )
    enriched_df = with_plan_columns(
        inputs_df, catalog, PRICE, "fonctionnalites_incluses"
    )
    return enriched_df.selectExpr(
        "request_id", *input_exprs, *to_select_exprs(derived_exprs)
    )
