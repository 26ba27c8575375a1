"""Drift metrics between a baseline sample and any number of current samples, computed for all columns at once.

Samples are passed as value counts (`column_name`, `value`, `n`), and `by` lists the columns that identify
each current sample. The baseline is summarized once and never replicated per current sample.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import case_when, to_columns
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.quantiles import with_cumulative_counts, compute_quantile_edges
from holdfast.session import run_concurrently
from holdfast.sources.storage import checkpoint_df, create_local_df

SIGNIFICANCE_LEVEL = 0.05

# Population stability index (PSI): use one bin per value up to this cardinality, and baseline quantile bins above it.
MAX_DISCRETE_VALUES = 12
MIN_BINS, MAX_BINS, VALUES_PER_BIN = 2, 10, 5
MIN_BIN_PROPORTION = 1e-6
PSI_VERDICT_EXPR = case_when(
    [("psi < 0.10", "'stable'"), ("psi < 0.25", "'moderee'")], "'importante'"
)


def kolmogorov_survival_expr(x: str) -> str:
    """Build a SQL expression for the Kolmogorov survival function, using whichever series converges faster at x."""
    alternating = " ".join(
        f"{'+' if k % 2 else '-'} exp({-2 * k * k} * {x} * {x})" for k in range(1, 7)
    )
    theta = " + ".join(
        f"exp(-pow({2 * k - 1} * pi() / {x}, 2) / 8)" for k in range(1, 5)
    )
    small_x_expr = f"1 - sqrt(2 * pi()) / {x} * ({theta})"
    return case_when(
        [(f"{x} = 0", "1D"), (f"{x} < 1", small_x_expr)], f"2 * ({alternating})"
    )


def _with_ks_significance(ks_df: DataFrame) -> DataFrame:
    return (
        ks_df.selectExpr(
            "*",
            "ks * sqrt(double(n_reference) * n_current / (n_reference + n_current)) AS _x",
        )
        .selectExpr("*", f"{kolmogorov_survival_expr('_x')} AS _p")
        .selectExpr(
            "* EXCEPT (_x, _p)",
            "if(_p < 1e-12, 0D, _p) AS p_value",
            f"_p < {SIGNIFICANCE_LEVEL} AS significant",
        )
    )


def _align_cumulative_counts(
    baseline_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Compute cumulative counts of the baseline (`n`) and pooled current samples (`m`) over the union of their values."""
    combined_df = baseline_df.selectExpr(
        "column_name", "value", "n", "0L AS m"
    ).unionByName(current_df.selectExpr("column_name", "value", "0L AS n", "n AS m"))
    counts_df = combined_df.groupBy("column_name", "value").agg(
        *to_columns(n="sum(n)", m="sum(m)")
    )
    return with_running_totals(
        counts_df, ["column_name"], ["value"], ["n", "m"]
    ).filter("total_n > 0 AND total_m > 0")


def _compute_ks(
    aligned_df: DataFrame, current_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    keys = [*by, "column_name"]
    cumulative_df = aligned_df
    if by:
        per_sample_df = with_running_totals(
            current_df.withColumnRenamed("n", "m"), keys, ["value"], ["m"]
        )
        cumulative_df = per_sample_df.join(
            aligned_df.drop("m", "running_m", "total_m"), ["column_name", "value"]
        )
    # The largest gap between the CDFs occurs at, or just below, a value in the current sample.
    gap_at = "abs(running_n / total_n - running_m / total_m)"
    gap_below = "abs((running_n - n) / total_n - (running_m - m) / total_m)"
    aggs = to_columns(
        n_reference="max(total_n)",
        n_current="max(total_m)",
        ks=f"max(greatest({gap_at}, {gap_below}))",
    )
    return _with_ks_significance(cumulative_df.groupBy(*keys).agg(*aggs))


def run_ks_tests(
    baseline_df: DataFrame, current_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov (KS) statistic and asymptotic p-value per sample and column."""
    return _compute_ks(
        _align_cumulative_counts(baseline_df, current_df), current_df, by
    )


def _get_lowest_values(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to `MAX_DISCRETE_VALUES` + 1 lowest values per group. The extra value marks a group as non-discrete."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY value)"
    return (
        counts_df.selectExpr("*", f"{row_number} AS place")
        .filter(f"place <= {MAX_DISCRETE_VALUES + 1}")
        .drop("place")
    )


def build_psi_profile(cumulative_df: DataFrame) -> DataFrame:
    """Summarize a baseline from `with_cumulative_counts` into a PSI profile with one small row per column.

    `grids` holds the bins for every supported bin count, `cuts` holds all their edges, and `first_values`
    holds the counts of the lowest values.
    """
    partition_clause = "PARTITION BY column_name, parts"
    # Extend the outer edges to infinity, except that a single edge is kept to separate two bins.
    upper_bounds = case_when(
        [
            ("lowest = highest", "array(edge, double('inf'))"),
            ("edge = highest", "array(double('inf'))"),
        ],
        "array(edge)",
    )
    bins_df = (
        compute_quantile_edges(
            cumulative_df, ["column_name"], range(MIN_BINS, MAX_BINS + 1)
        )
        .selectExpr(
            "*",
            f"min(edge) OVER ({partition_clause}) AS lowest",
            f"max(edge) OVER ({partition_clause}) AS highest",
        )
        .filter("edge > lowest OR lowest = highest")
        .selectExpr(
            "column_name",
            "total_n",
            "parts",
            "at_most",
            f"explode({upper_bounds}) AS upper",
        )
        .selectExpr(
            "*",
            f"lag(upper, 1, double('-inf')) OVER ({partition_clause} ORDER BY upper) AS lower",
            f"at_most - lag(at_most, 1, 0) OVER ({partition_clause} ORDER BY upper) AS n",
        )
    )
    lowest_values_df = _get_lowest_values(
        cumulative_df.select("column_name", "value", "n"), ["column_name"]
    )
    aggs = to_columns(
        n_reference="max(total_n)",
        grids="sort_array(collect_list(struct(parts, lower, upper, n)) FILTER (WHERE parts IS NOT NULL))",
        cuts="sort_array(collect_set(upper))",
        first_values="map_from_entries(collect_list(struct(value, n)) FILTER (WHERE value IS NOT NULL))",
    )
    profile_df = (
        bins_df.unionByName(lowest_values_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*aggs)
    )
    return create_local_df(
        profile_df.sparkSession, profile_df.collect(), profile_df.schema
    )


def compute_psi_counts(
    current_df: DataFrame, profile_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Reduce current value counts to the few dozen rows per sample and column needed for PSI.

    Values are binned by the profile's cut points, and the lowest values are also counted individually in `exact` rows.
    The counts are additive across batches of the same sample.
    """
    keys = [*by, "column_name"]
    joined_df = current_df.join(F.broadcast(profile_df), "column_name")
    upper_edge = "filter(cuts, cut -> cut >= value)[0]"
    binned_df = (
        joined_df.selectExpr(*keys, f"{upper_edge} AS value", "n")
        .groupBy(*keys, "value")
        .agg(*to_columns(n="sum(n)"))
    )
    maybe_discrete_df = joined_df.filter(
        f"size(first_values) <= {MAX_DISCRETE_VALUES}"
    ).select(*binned_df.columns)
    return binned_df.selectExpr("*", "false AS exact").union(
        _get_lowest_values(maybe_discrete_df, keys).selectExpr("*", "true")
    )


def compute_psi_from_counts(
    counts_df: DataFrame, profile_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute PSI from the output of `compute_psi_counts`, choosing bins per sample and column."""
    keys = [*by, "column_name"]
    aggs = to_columns(
        n_current="sum(n) FILTER (WHERE NOT exact)",
        by_cut="collect_list(struct(value, n)) FILTER (WHERE NOT exact)",
        own_values="map_from_entries(collect_list(struct(value, n)) FILTER (WHERE exact))",
    )
    values = "sort_array(array_union(map_keys(first_values), map_keys(own_values)))"
    value_bins = f"transform({values}, v -> struct(first_values[v] AS expected, own_values[v] AS observed))"
    num_bins = f"greatest({MIN_BINS}, least({MAX_BINS}, least(n_reference, n_current) div {VALUES_PER_BIN}))"
    observed_count = "aggregate(by_cut, 0L, (total, c) -> total + if(c.value > bin.lower AND c.value <= bin.upper, c.n, 0))"
    baseline_bins = f"filter(grids, bin -> bin.parts = {num_bins})"
    quantile_bins = f"transform({baseline_bins}, bin -> struct(bin.n AS expected, {observed_count} AS observed))"
    expected = f"greatest(bin.expected / n_reference, {MIN_BIN_PROPORTION})"
    observed = f"greatest(bin.observed / n_current, {MIN_BIN_PROPORTION})"
    return (
        counts_df.groupBy(*keys)
        .agg(*aggs)
        .join(F.broadcast(profile_df), "column_name")
        .selectExpr(
            "*",
            f"if(size({values}) <= {MAX_DISCRETE_VALUES}, {value_bins}, {quantile_bins}) AS bins",
        )
        .selectExpr(
            *keys,
            "n_current",
            "size(bins) AS bins",
            f"aggregate(bins, 0D, (total, bin) -> total + ({observed} - {expected}) * ln({observed} / {expected})) AS psi",
        )
        .selectExpr("*", f"{PSI_VERDICT_EXPR} AS verdict")
    )


def compute_psi(
    baseline_df: DataFrame, current_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_current`, `bins`, `psi` and `verdict` for each sample and column with values in both inputs."""
    profile_df = build_psi_profile(with_cumulative_counts(baseline_df, ["column_name"]))
    return compute_psi_from_counts(
        compute_psi_counts(checkpoint_df(current_df), profile_df, by), profile_df, by
    )


def build_drift_report(
    baseline_df: DataFrame, current_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Combine the KS and PSI results, ranking each sample's columns by descending `psi`."""
    current_df = checkpoint_df(current_df)
    aligned_df = _align_cumulative_counts(baseline_df, current_df)
    jobs = {
        "tests": lambda: _compute_ks(aligned_df, current_df, by),
        "profile": lambda: build_psi_profile(aligned_df.filter("n > 0")),
    }
    ks_df, profile_df = run_concurrently(current_df.sparkSession, jobs).values()
    psi_df = compute_psi_from_counts(
        compute_psi_counts(current_df, profile_df, by), profile_df, by
    ).drop("bins", "n_current")
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    rank = f"row_number() OVER ({partition_clause} ORDER BY round(psi, 9) DESC, column_name)"
    return ks_df.join(psi_df, [*by, "column_name"]).selectExpr("*", f"{rank} AS rank")


def compute_approx_ks(
    baselines_df: DataFrame,
    current_df: DataFrame,
    by: Sequence[str],
    num_quantiles: int = 400,
) -> DataFrame:
    """Approximate the KS statistic between each baseline and one current sample, within 2/`num_quantiles`.

    Inputs are in long format, one row per observed value. One scan reduces each side to a sketch of evenly spaced
    quantiles, whose CDF is within 1/`num_quantiles` of the true CDF, even with ties. KS is computed on the sketches.
    """
    keys = [*by, "column_name"]
    probabilities = ", ".join(
        f"{(index + 0.5) / num_quantiles}D" for index in range(num_quantiles)
    )
    sketch = f"percentile_approx(value, array({probabilities}), {num_quantiles * 5})"
    baseline_sketch_df = baselines_df.groupBy(*keys).agg(
        *to_columns(n_reference="count(*)", ours=sketch)
    )
    current_sketch_df = current_df.groupBy("column_name").agg(
        *to_columns(n_current="count(*)", theirs=sketch)
    )
    rank_diff = f"sum(if(index < {num_quantiles}, 1, -1)) OVER (PARTITION BY {', '.join(keys)} ORDER BY x)"
    return (
        baseline_sketch_df.join(F.broadcast(current_sketch_df), "column_name")
        .selectExpr(
            *keys,
            "n_reference",
            "n_current",
            "posexplode(concat(ours, theirs)) AS (index, x)",
        )
        .selectExpr("*", f"abs({rank_diff}) / {num_quantiles} AS gap")
        .groupBy(*keys, "n_reference", "n_current")
        .agg(*to_columns(ks="max(gap)"))
    )
