"""Score streaming prediction requests and maintain the latest served score for each client."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.models.trees import TreeModel
from holdfast.plans import scoring, worklist
from holdfast.schema import KEY, to_ddl
from holdfast.sources.tree_tables import ModelId
from holdfast.streaming.runner import run_micro_batches
from holdfast.streaming.sinks import DailyLog, KeyedTable, build_event_time_exprs

_RESPONSE_TYPES = {
    "request_id": "bigint",
    "endpoint": "string",
    "status": "string",
    "missing": "string",
    "probability": "double",
    "alert": "boolean",
    "lifetime_value_eur": "double",
}
_SCORE_SCHEMA = """client_id string, score_id bigint, scored_at timestamp_ntz,
    probability double, alert boolean, lifetime_value_eur double"""


def _get_response_log(folder: str) -> DailyLog:
    return DailyLog(f"{folder}/answers", to_ddl(_RESPONSE_TYPES))


def start_scoring_stream(
    requests_df: DataFrame,
    models: Mapping[ModelId, TreeModel],
    folder: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append exactly one response per request to the table under `folder`, even for late or duplicate requests."""
    log = _get_response_log(folder)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses_df = (
            scoring.answers(batch_df, models)
            .select(*_RESPONSE_TYPES, "day", "minute")
            .distinct()
        )
        log.append(
            responses_df.join(
                log.earlier_keys("request_id", batch_df, batch_id),
                "request_id",
                "left_anti",
            ),
            batch_id,
        )

    events_df = requests_df.selectExpr(
        "request_id", "endpoint", *build_event_time_exprs("received_at"), "body"
    )
    return run_micro_batches(events_df, score_batch, folder, every)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return all responses written so far."""
    return _get_response_log(folder).read(spark).select(*_RESPONSE_TYPES)


def _get_scores_table(folder: str) -> KeyedTable:
    return KeyedTable(
        f"{folder}/latest_scores", _SCORE_SCHEMA, KEY, worklist.latest_scores
    )


def upsert_latest_scores(
    scores_df: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch of scores into the table under `folder`. A late score only replaces an older one."""
    return run_micro_batches(
        worklist.filter_client_scores(scores_df),
        _get_scores_table(folder).upsert,
        folder,
        every,
    )


def read_latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest score for each client."""
    return _get_scores_table(folder).read(spark)
