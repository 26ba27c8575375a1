"""Deduplication by key.

Both operators are aggregations, so map-side partial aggregation reduces a skewed key to one row
per input partition before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import to_columns, quoted


def _select_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], agg_func: str, **extra_aggs: str
) -> DataFrame:
    value_cols = ", ".join(quoted(name) for name in df.columns if name != key)
    deduped_df = df.groupBy(key).agg(
        *to_columns(
            _row=f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)}))",
            **extra_aggs,
        )
    )
    return deduped_df.select(key, "_row.*", *extra_aggs)


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key and count the dropped duplicates in `removed`. Null keys form one group."""
    return _select_row_per_key(df, key, order_by, "min_by", removed="count(*) - 1")


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key. Its nulls are never filled from earlier rows."""
    return _select_row_per_key(df, key, order_by, "max_by")
