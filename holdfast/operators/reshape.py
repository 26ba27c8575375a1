"""Reshape wide data to long (column, value) format so that one job can process any number of columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, to_columns, quoted


def unpivot_columns(
    df: DataFrame,
    columns: Iterable[str] | Mapping[str, str],
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per non-null value, with `id_columns`, `column_name` and `value`.

    `columns` holds either column names or a mapping from names to SQL expressions.
    """
    value_exprs = (
        columns
        if isinstance(columns, Mapping)
        else {name: quoted(name) for name in columns}
    )
    stack_args = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in value_exprs.items()
    )
    return df.selectExpr(
        *id_columns, f"stack({len(value_exprs)}, {stack_args}) AS (column_name, value)"
    ).filter("value IS NOT NULL")


def unpivot_numeric_columns(
    df: DataFrame, columns: Iterable[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, dropping null, NaN and infinite values."""
    cast_exprs = {name: f"double({quoted(name)})" for name in columns}
    return unpivot_columns(df, cast_exprs, id_columns).filter(
        "abs(value) < double('inf')"
    )


def value_counts(
    values_df: DataFrame, group_by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Count the occurrences of each `value` per group as `n`."""
    return values_df.groupBy(*group_by, "value").agg(*to_columns(n="count(*)"))


def remap_value_counts(
    counts_df: DataFrame, value_expr: str, group_by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Apply `value_expr` once per distinct value in each group, drop null results and re-aggregate the counts."""
    mapped_df = counts_df.selectExpr(
        *group_by, f"explode(array({value_expr})) AS value", "n"
    ).filter("value IS NOT NULL")
    return mapped_df.groupBy(*group_by, "value").agg(*to_columns(n="sum(n)"))
