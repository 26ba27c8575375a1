"""Size-aware broadcast join hints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.storage import checkpoint_with_metric

BROADCAST_LIMIT_BYTES = 32 << 20


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize the typically small side of a join, and add a broadcast hint only if it fits in `limit_bytes`.

    Without a hint, Spark learns the size of an aggregate only after it has started shuffling the
    large side. Above the limit, a regular join is used and adaptive query execution handles skew.
    """
    df, size_bytes = checkpoint_with_metric(df, "sum(octet_length(to_json(struct(*))))")
    return F.broadcast(df) if size_bytes <= limit_bytes else df
