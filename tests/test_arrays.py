"""Tests for cached row matrices."""

import numpy as np
from pyspark import TaskContext

from holdfast.operators import arrays


def test_rows_per_task_are_bounded_regardless_of_input_partitioning(spark, monkeypatch):
    def count_rows_by_partition(values):
        return np.bincount([TaskContext.get().partitionId()], [values.shape[1]], 1024)

    monkeypatch.setattr(arrays, "PARTITION_BYTES", 20_000 * 8)
    with arrays.Matrices(spark.range(0, 300_000, numPartitions=1), ["id"]) as matrices:
        row_counts = matrices.summed({0: count_rows_by_partition})[0]
    assert row_counts.sum() == 300_000
    assert row_counts.max() <= 20_000
