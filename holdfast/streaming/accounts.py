"""Maintain a cleaned table with one row per client from a stream of out-of-order bronze rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans import cleaning
from holdfast.schema import KEY, SILVER_TYPES, to_ddl
from holdfast.streaming.runner import run_micro_batches
from holdfast.streaming.sinks import KeyedTable

_CLEAN_TYPES = {KEY: "string", "row_id": "bigint"} | {
    name: dtype
    for name, dtype in SILVER_TYPES.items()
    if name not in ("commentaire_csm", "jeu")
}
_STORED_TYPES = _CLEAN_TYPES | {
    "source_file": "string",
    "source_line": "bigint",
    "failed_rule": "string",
}


def _get_clients_table(folder: str) -> KeyedTable:
    def deduplicate(df: DataFrame) -> DataFrame:
        return cleaning.deduplicate_exports(df).drop("removed")

    return KeyedTable(f"{folder}/clients", to_ddl(_STORED_TYPES), KEY, deduplicate)


def upsert_clean_accounts(
    bronze_df: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the table under `folder`, keeping each client's first row in source order.

    If that row fails a business rule, the client is excluded. The row is retained as a tombstone so that
    rows later in source order cannot restore the client.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = cleaning.with_failed_rule(cleaning.deduplicate_exports(batch_df))
        _get_clients_table(folder).upsert(
            cleaning.clean_exports(validated_df).selectExpr(*_STORED_TYPES), batch_id
        )

    return run_micro_batches(
        bronze_df.filter(cleaning.BUSINESS_RULES[KEY]), upsert_batch, folder, every
    )


def read_clean_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoded, typed records of clients whose first row so far passes every business rule."""
    return (
        _get_clients_table(folder)
        .read(spark)
        .filter("failed_rule IS NULL")
        .selectExpr(*_CLEAN_TYPES)
    )
