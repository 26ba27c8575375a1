"""Running aggregates and row numbering for groups of any size.

A window function sorts each group in a single task. To avoid that, these operators range-partition rows by
(group, order) into slices of bounded size, so a large group spans many slices. Each slice is processed
independently and combined with a one-row summary of the preceding slices. The rows are shuffled once, and
the results are exact.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import to_select_exprs, literal_list, to_columns, quoted
from holdfast.sources.storage import checkpoint_df, checkpoint_with_metric

Order = Sequence[str | Column]

SLICE_ROWS = 250_000
_SAMPLES_PER_SLICE = 20
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _with_slice(rows: DataFrame, count: int, keys: Sequence[str]) -> DataFrame:
    """Add a `_slice` index by binary search over range boundaries computed once from a sample."""
    num_slices = math.ceil(count / SLICE_ROWS)
    sort_key = f"struct({', '.join(to_select_exprs({f'key_{index}': key for index, key in enumerate(keys)}))})"
    sample_df = rows.sample(min(1.0, _SAMPLES_PER_SLICE / SLICE_ROWS), seed=0)
    sorted_keys_df = sample_df.selectExpr(
        f"sort_array(collect_list({sort_key})) AS keys"
    )
    bounds_expr = f"transform(sequence(1L, {num_slices - 1}L), slice -> get(keys, int(slice * size(keys) div {num_slices})))"
    bounds = checkpoint_df(
        sorted_keys_df.selectExpr(f"{bounds_expr} AS bounds")
    ).scalar()
    search_steps = literal_list(
        2**power for power in reversed(range(num_slices.bit_length()))
    )
    slice_expr = f"aggregate(array({search_steps}), 0, (at, step) -> if(get(_bounds, at + step - 1) <= _key, at + step, at))"
    keyed_df = rows.withColumns({"_key": F.expr(sort_key), "_bounds": bounds})
    return keyed_df.selectExpr("* EXCEPT (_key, _bounds)", f"{slice_expr} AS _slice")


def _with_slice_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    slice_aggs: Mapping[str, str],
    carried: Mapping[str, str],
) -> DataFrame:
    """Add `_slice` and the `carried` columns, which are null unless the row's group spans multiple slices.

    `carried` maps column names to window expressions over the per-slice aggregates in `slice_aggs`. The
    `{slices}` placeholder expands to a window spec partitioned by group and ordered by slice.
    """
    rows, count = checkpoint_with_metric(rows, "count(*)")
    if count <= SLICE_ROWS:
        return rows.selectExpr(
            "*", "0 AS _slice", *to_select_exprs(dict.fromkeys(carried, "NULL"))
        )
    rows = _with_slice(rows, count, [*group_by, *order_by])
    keys = [*group_by, "_slice"]
    group_partition = f"PARTITION BY {', '.join(group_by) or 0}"
    window_exprs = {
        name: expression.format(slices=f"{group_partition} ORDER BY _slice")
        for name, expression in carried.items()
    }
    multi_slice_df = (
        rows.groupBy(*keys)
        .agg(*to_columns(**slice_aggs))
        .selectExpr(
            *keys,
            *to_select_exprs(window_exprs),
            f"count(*) OVER ({group_partition}) AS _slices",
        )
        .filter("_slices > 1")
    )
    # Small enough to broadcast: only the first and last group in a slice can span other slices.
    return rows.join(F.broadcast(multi_slice_df.drop("_slices")), keys, "left")


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum (`running_<m>`) and group total (`total_<m>`) of each measure.

    Group keys must not be null. The `order_by` expressions sort ascending and must have no ties within a group.
    """
    slice_partition = f"PARTITION BY {', '.join([*group_by, '_slice'])}"
    carried = {}
    sum_exprs = {}
    running_window = (
        f"{slice_partition} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    for name in measures:
        carried[f"_before_{name}"] = (
            f"sum({name}) OVER ({{slices}} {_PRECEDING_ROWS_FRAME})"
        )
        carried[f"_all_{name}"] = f"sum({name}) OVER ({{slices}} {_ALL_ROWS_FRAME})"
        sum_exprs[f"running_{name}"] = (
            f"sum({name}) OVER ({running_window}) + coalesce(_before_{name}, 0)"
        )
        sum_exprs[f"total_{name}"] = (
            f"coalesce(_all_{name}, sum({name}) OVER ({slice_partition} ORDER BY {', '.join(order_by)} {_ALL_ROWS_FRAME}))"
        )
    sliced_df = _with_slice_aggregates(
        rows, group_by, order_by, {name: f"sum({name})" for name in measures}, carried
    )
    return sliced_df.selectExpr(*map(quoted, rows.columns), *to_select_exprs(sum_exprs))


def with_rank(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `rank` within its group, and the `group_size`."""
    counted_df = with_running_totals(
        rows.selectExpr("*", "1L AS _one"), group_by, order_by, ["_one"]
    )
    return counted_df.drop("_one").withColumnsRenamed(
        {"running__one": "rank", "total__one": "group_size"}
    )


def with_preceding_max(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], measure: str
) -> DataFrame:
    """Add `earlier_maximum`, the maximum `measure` over the group's preceding rows, or null if there is none."""
    max_expr = f"max({measure})"
    sliced_df = _with_slice_aggregates(
        rows,
        group_by,
        order_by,
        {measure: max_expr},
        {"_before": f"{max_expr} OVER ({{slices}} {_PRECEDING_ROWS_FRAME})"},
    )
    slice_max_expr = f"{max_expr} OVER (PARTITION BY {', '.join([*group_by, '_slice'])} ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME})"
    return sliced_df.selectExpr(
        *map(quoted, rows.columns),
        f"greatest(_before, {slice_max_expr}) AS earlier_maximum",
    )


def with_position(rows: DataFrame, order_by: Order) -> DataFrame:
    """Add `position`, a consecutive 1-based row number across the whole DataFrame, using a single sort."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _id"
    )
    sliced_df = checkpoint_df(indexed_df)
    offsets_df = (
        sliced_df.groupBy("_slice")
        .agg(*to_columns(size="count(*)", last_id="max(_id)"))
        .selectExpr("_slice", "sum(size) OVER (ORDER BY _slice) - last_id AS _shift")
    )
    # Small enough to broadcast: there is one offset per partition.
    joined_df = sliced_df.join(F.broadcast(offsets_df), "_slice")
    return joined_df.selectExpr(
        "* EXCEPT (_slice, _id, _shift)", "_id + _shift AS position"
    )
