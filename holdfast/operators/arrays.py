"""Conversion of numeric columns for Python tasks: one Spark array per row, one numpy matrix per batch."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import quoted

# Target uncompressed size of the matrices in one cached partition.
PARTITION_BYTES = 128 << 20

# Values per block, sized so that a few arrays stay in the CPU cache between operations.
CACHE_BLOCK_VALUES = 16_384


def reuse_freed_memory() -> None:
    """Make the allocator reuse freed memory, avoiding page faults in tasks that create many temporary arrays.

    glibc retains up to twice the size of the largest freed block under 32 MB. This allocation is never accessed.
    """
    np.empty(31 << 20, np.uint8)


def iter_cache_blocks(count: int, size: int = CACHE_BLOCK_VALUES) -> Iterator[slice]:
    """Split `count` indices into slices, so that chained operations avoid full-length temporary arrays."""
    return (slice(start, start + size) for start in range(0, count, size))


def vector(columns: Iterable[str]) -> str:
    """Build a SQL expression that combines the columns into an array of doubles."""
    return f"CAST(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"


def to_matrix(vectors: pa.ListArray, num_cols: int) -> np.ndarray:
    """Convert a batch of vectors to a (column, row) matrix. Nulls and infinities become NaN."""
    values = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), num_cols)
        .T.copy()
    )
    values[np.isinf(values)] = np.nan
    return values


def to_vectors(values: np.ndarray) -> pa.ListArray:
    """Convert a (column, row) matrix to a batch of vectors."""
    num_cols, num_rows = values.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, values.T.ravel()
    )


class Matrices:
    """Context manager that converts columns to per-group (column, row) matrices once and caches them until exit."""

    def __init__(self, rows: DataFrame, columns: Sequence[str], group_expr: str = "0"):
        num_cols = self._width = len(columns)

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values, group_ids = (
                    to_matrix(batch["inputs"], num_cols),
                    batch["part"].to_numpy(),
                )
                unique_ids = np.unique(group_ids)
                matrices = [
                    values[:, group_ids == group_id].tobytes()
                    for group_id in unique_ids
                ]
                compressed = [pa.compress(matrix, "lz4", True) for matrix in matrices]
                yield pa.record_batch(
                    {
                        "part": unique_ids,
                        "size": list(map(len, matrices)),
                        "matrix": compressed,
                    }
                )

        vectors_df = rows.selectExpr(
            f"int({group_expr}) AS part", f"{vector(columns)} AS inputs"
        )
        self._rows = rows
        self._blocks = vectors_df.mapInArrow(
            serialize_batches, "part int, size bigint, matrix binary"
        )

    def __enter__(self) -> "Matrices":
        # Rows are much larger as doubles than on disk, so the input file partitioning does not bound memory use.
        if (
            min_partitions := math.ceil(
                self._rows.count() * self._width * 8 / PARTITION_BYTES
            )
        ) > 1:
            num_cores = self._rows.sparkSession.sparkContext.defaultParallelism
            self._blocks = self._blocks.repartition(
                math.ceil(min_partitions / num_cores) * num_cores
            )
        self._blocks.persist()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def summed(
        self, stat_fns: Mapping[int, Callable[[np.ndarray], np.ndarray]]
    ) -> dict[int, np.ndarray]:
        """Sum each requested group's fixed-size statistic over its matrices in one pass, returning flat arrays."""
        num_cols = self._width

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(float)
            for batch in batches:
                for group_id, size, matrix in zip(
                    batch["part"].to_pylist(),
                    batch["size"].to_pylist(),
                    batch["matrix"],
                ):
                    if group_id in stat_fns:
                        values = np.frombuffer(
                            pa.decompress(matrix.as_buffer(), size, "lz4")
                        ).reshape(num_cols, -1)
                        totals[group_id] += stat_fns[group_id](values).ravel()
            for group_id, total in totals.items():
                yield pa.record_batch(
                    {
                        "part": [group_id] * len(total),
                        "place": np.arange(len(total)),
                        "total": total,
                    }
                )

        partial_sums_df = self._blocks.mapInArrow(
            compute_partial_sums, "part bigint, place bigint, total double"
        )
        sums = partial_sums_df.groupBy("part", "place").sum("total").toArrow()
        sorted_sums = (
            sums.sort_by([("part", "ascending"), ("place", "ascending")])
            .column(2)
            .to_numpy()
        )
        return dict(zip(sorted(stat_fns), sorted_sums.reshape(len(stat_fns), -1)))
