"""Document quality rules, and host-level filtering based on document failure rates.

Failure rates are noisy for hosts with few documents, so they are shrunk towards a beta prior estimated from
all hosts. Everything runs in Spark SQL. Evaluation scans the texts once without shuffling them, and host counts
use partial aggregation, so they are robust to skew. Filtering scans the texts again, and shuffles them if the
set of rejected row keys is too large to broadcast.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.sql import let, literal, to_columns
from holdfast.llm.corpus import row_key, texts, exclude_keys
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.storage import stage_as_table

WORD = literal(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

# Bounds on the prior's effective sample size, in documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6

_SOURCE = "trim(CAST(source AS string))"
_HOST = f"nullif(regexp_replace(lower(coalesce(try_parse_url({_SOURCE}, 'HOST'), {_SOURCE})), '^www[.]', ''), '')"
_KEY = row_key("source")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds: minimum word count, maximum percentages (of words, word characters or lines) and host failure rate."""

    min_words: int = 20
    repeated_words_pct: int = 30
    symbols_pct: int = 5
    duplicate_lines_pct: int = 50
    host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """A beta distribution over failure rates, parameterised by mean and strength (alpha + beta)."""

    mean: float
    strength: float


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by a repeated n-gram of `WINDOW_WORDS` words."""
    # Slicing out each window would copy the array every time, so combine the hashes of half windows instead.
    window_hashes, width = words, 1
    while width < WINDOW_WORDS:
        halves = f"slice(parts, 1, size(parts) - {width}), slice(parts, {width + 1}, size(parts))"
        window_hashes = let(
            f"zip_with({halves}, (a, b) -> xxhash64(a, b))", parts=window_hashes
        )
        width = 2 * width
    covered_count = let(
        f"aggregate(transform(starts, (at, i) -> least({WINDOW_WORDS}, get(starts, i + 1) - at)), 0, (a, b) -> a + b)",
        sorted="sort_array(transform(windows, (hash, at) -> named_struct('hash', hash, 'at', at)))",
        starts="sort_array(filter(sorted, (w, i) -> w.hash IN (get(sorted, i - 1).hash, get(sorted, i + 1).hash)).at)",
    )
    repeated_count = let(
        f"IF(size(array_distinct(windows)) = size(windows), 0, {covered_count})",
        windows=window_hashes,
    )
    return f"IF(size({words}) <= {WINDOW_WORDS}, 0, {repeated_count})"


def _compute_text_metrics(text: str) -> str:
    without_symbols = text
    for symbol in SYMBOLS:
        without_symbols = f"replace({without_symbols}, {literal(symbol)})"
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"octet_length({text}) - octet_length({without_symbols})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
    }
    fields = ", ".join(f"'{name}', bigint({expr})" for name, expr in metrics.items())
    return let(
        f"named_struct({fields})",
        words=f"regexp_extract_all({text}, {WORD}, 0)",
        lines=f"filter(split({text}, '\\n'), line -> line RLIKE {WORD})",
    )


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.repeated_words_pct} * n_words"
    failed = f"""{base_failed} OR 100 * n_symbols > {rules.symbols_pct} * word_chars
        OR 100 * n_dup_lines > {rules.duplicate_lines_pct} * n_lines"""
    return (
        texts(documents, host=_HOST, key=_KEY)
        .selectExpr(
            "key", "doc_id", "host", f"inline(array({_compute_text_metrics('text')}))"
        )
        .select("*", *to_columns(base_failed=base_failed, failed=failed))
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit the prior to per-host `documents` and `failures` counts using the beta-binomial method of moments.

    Only between-host variance in excess of sampling noise is used. If there is none, the prior has maximum strength.
    """
    total_aggs = to_columns(
        hosts="count(*)",
        documents="sum(documents)",
        failures="sum(failures)",
        squared_sizes="sum(pow(documents, 2))",
        squared_rates="sum(pow(failures, 2) / documents)",
    )
    totals = host_counts.agg(*total_aggs).first()
    if not totals.hosts:
        return BetaPrior(0.0, WEAKEST_PRIOR)
    mean = totals.failures / totals.documents
    sampling_variance = mean * (1 - mean)
    excess_dispersion = (
        totals.squared_rates
        - mean * totals.failures
        - sampling_variance * (totals.hosts - 1)
    )
    max_excess_dispersion = sampling_variance * (
        totals.documents - totals.squared_sizes / totals.documents - (totals.hosts - 1)
    )
    strength = (
        max_excess_dispersion / excess_dispersion - 1
        if excess_dispersion > 0
        else STRONGEST_PRIOR
    )
    return BetaPrior(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each host's posterior mean failure rate and rejection flag, given rows with `host` and `failed`."""
    count_aggs = to_columns(documents="count(*)", failures="count_if(failed)")
    host_counts = (
        rule_results.filter("host IS NOT NULL").groupBy("host").agg(*count_aggs)
    )
    prior = fit_prior(host_counts)
    posterior_rate = f"(failures + {literal(prior.mean * prior.strength)}) / (documents + {literal(prior.strength)})"
    return host_counts.select(
        "host",
        *to_columns(
            host_failure_rate=posterior_rate,
            host_rejected=f"{posterior_rate} > {literal(max_failure_rate)}",
        ),
    )


def _evaluate_documents(documents: DataFrame, rules: QualityRules) -> DataFrame:
    rule_results = stage_as_table(_apply_quality_rules(documents, rules), "quality")
    host_results = broadcast_if_small(
        evaluate_hosts(rule_results, rules.host_failure_rate)
    )
    return rule_results.join(host_results, "host", "left").selectExpr(
        "*", "NOT failed AND host_rejected IS NOT TRUE AS kept"
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text metrics, host results and a `kept` flag for each row of `documents`, including duplicates.

    `base_failed` flags documents that are too short or repetitive, and `failed` flags those that violate any rule.
    A document is kept unless it failed or its host is rejected; a value exactly at a threshold passes. The host is
    parsed from the URL in `source`, falling back to `source` itself, then lowercased and stripped of `www.`.
    Documents with no host are evaluated on the document rules alone and have null host columns. A null text has
    zero words. Null ids are passed through.
    """
    return _evaluate_documents(documents, rules).drop("key")


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, preserving all columns."""
    return exclude_keys(
        documents, _KEY, _evaluate_documents(documents, rules).filter("NOT kept")
    )
