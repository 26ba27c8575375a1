"""A toxicity classifier that uses counterfactual logit pairing to reduce identity bias.

The model is a logistic regression whose features (cues) are words and prefixes associated with toxicity. Weights
are non-negative, so no feature can cancel out an insult. A length penalty offsets chance matches in longer texts.
A text longer than most examples is split into passages and gets the maximum score, so padding cannot hide abuse.

Abuse often names its targets, so a naive classifier learns identity terms as toxic. To counter this, each labelled
sentence with an identity term is paired with copies about other groups, and any logit difference is penalised.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import literal_list, literal, to_columns
from holdfast.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    flatten_bytes,
    slice_text_batches,
)
from holdfast.llm.corpus import DOC_ID, TEXT, configure_arrow_batch_size, texts
from holdfast.llm.words import split_words
from holdfast.sources.storage import Stage, scratch

# Neutral identity terms. Terms in the same tuple can be substituted for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indigenous"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)
STEM_LENGTHS = (3, 5, 7)
# Cap on a word's term frequency within one text.
MAX_REPEATS = 2
MIN_PASSAGE_WORDS = 20
MAX_EPOCHS = 100
TOXICITY_THRESHOLD = 0.5

# Every non-alphanumeric ASCII byte is a word separator.
_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting the classifier.

    Training uses at most `max_examples` labelled documents, sampled by id hash. It selects the top `max_cues`
    features by G statistic among those that are at least `min_ratio` times as frequent in toxic text and score
    at least `min_evidence`. `l2` scales half the sum of squared weights relative to the total log loss. The
    counterfactuals for one term in one sentence together weigh as much as `counterfactual_weight` documents.
    """

    max_examples: int = 30_000
    max_cues: int = 1000
    min_ratio: float = 4.0
    min_evidence: float = 20.0
    l2: float = 0.1
    counterfactual_weight: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted intercept, length penalty (`allowance`), passage size and feature weights. `abc-` denotes a prefix."""

    intercept: float
    allowance: float
    passage_words: int
    weights: dict[str, float]


class _FeatureCounts(NamedTuple):
    """Sparse counts per text, distinct word and feature. `texts` holds row indices and `places` indexes `cues`."""

    cues: pa.Array
    texts: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    log_lengths: np.ndarray


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_words(batch_texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    content, offsets = flatten_bytes(batch_texts)
    return split_words(
        to_binary_array(_SEPARATOR_TO_SPACE[content], offsets).view(pa.large_string())
    )


def _split_passages(
    offsets: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of evenly sized passages of at most `max_words` words, and each text's first passage index."""
    sizes = np.diff(offsets)
    n_passages = np.maximum(-(-sizes // max_words), 1)
    first_passages = sizes_to_offsets(n_passages)
    row_indices = offsets_to_row_indices(first_passages)
    starts = (
        offsets[row_indices]
        + (np.arange(len(row_indices)) - first_passages[row_indices])
        * sizes[row_indices]
        // n_passages[row_indices]
    )
    return np.append(starts, offsets[-1]), first_passages[:-1]


def _count_features(
    words: pa.DictionaryArray,
    offsets: np.ndarray,
    vocabulary: Iterable[str] | None = None,
) -> _FeatureCounts:
    """Count occurrences of the features in `vocabulary`, or of all words and prefixes by default."""
    pairs, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | words.indices.to_numpy(),
        return_counts=True,
    )
    row_indices = pairs >> 32
    counts = np.minimum(counts, MAX_REPEATS)
    terms = pc.utf8_trim(pc.utf8_lower(words.dictionary), "¡¿«»‹›‘’‚“”„…–—\xa0")
    sizes = pc.utf8_length(terms).to_numpy()
    stems = [
        pc.if_else(
            sizes >= size, pc.utf8_replace_slice(terms, size, 1 << 31, "-"), None
        )
        for size in STEM_LENGTHS
    ]
    candidates = pa.concat_arrays([terms, *stems])
    features = (
        candidates.unique().drop_null()
        if vocabulary is None
        else pa.array(vocabulary, pa.large_string())
    )
    feature_indices = (
        pc.index_in(candidates, features)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(stems), -1)[:, pairs & 0xFFFFFFFF]
    )
    matched = np.nonzero(feature_indices >= 0)[1]
    log_lengths = np.log1p(np.bincount(row_indices, minlength=len(offsets) - 1) / 100)
    return _FeatureCounts(
        features,
        row_indices[matched],
        feature_indices[feature_indices >= 0],
        counts[matched],
        log_lengths,
    )


def _select_features(
    examples: DataFrame, config: TrainingConfig, stage: Stage
) -> list[str]:
    def count_by_class(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            occurrences = _count_features(*_extract_words(batch["text"]))
            targets = batch["target"].to_numpy()[occurrences.texts]
            toxic, clean = (
                np.bincount(occurrences.places, occurrences.counts * (targets == label))
                for label in (1, 0)
            )
            yield pa.record_batch(
                {
                    "cue": occurrences.cues.cast(pa.string()),
                    "toxic": toxic * 1.0,
                    "clean": clean * 1.0,
                }
            )

    sums = to_columns(toxic="sum(toxic)", clean="sum(clean)")
    counts = stage(
        examples.mapInArrow(count_by_class, "cue string, toxic double, clean double")
        .groupBy("cue")
        .agg(*sums)
    )
    totals = counts.agg(*sums).first()
    if not all(totals):
        return []
    g_test_terms = (
        f"coalesce({name} * ln({name} / (toxic + clean) / {literal(total / sum(totals))}), 0)"
        for name, total in totals.asDict().items()
    )
    top_features = (
        counts.filter(
            f"toxic >= clean * {literal(config.min_ratio * totals.toxic / totals.clean)}"
        )
        .selectExpr("cue", f"2 * ({' + '.join(g_test_terms)}) AS evidence")
        .filter(f"evidence >= {config.min_evidence}")
        .orderBy(F.desc("evidence"), "cue")
        .limit(config.max_cues)
    )
    return [row.cue for row in top_features.collect()]


def _swap_identity_terms(
    examples: DataFrame, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return counterfactual pairs (`sentence`, `swapped`), each with its `share` of the identity term's weight."""
    swaps = ", ".join(
        f"struct({literal_list([rf'(?iU)\b\Q{term}\E\b', replacement, 1 / (len(group) - 1)])})"
        for group in groups
        for term, replacement in permutations(group, 2)
    )
    terms = f"array({literal_list(term.lower() for group in groups for term in group)})"
    sentences = examples.selectExpr(
        f"explode(split(text, {literal(r'[.!?]\s|\n')})) AS sentence"
    )
    identity_sentences = sentences.filter(
        f"arrays_overlap(split(lower(sentence), {literal(r'\P{L}+')}), {terms})"
    )
    matching_swaps = f"inline(filter(array({swaps}), swap -> sentence RLIKE swap.col1)) AS (pattern, other, share)"
    swapped = "regexp_replace(sentence, pattern, other) AS swapped"
    return identity_sentences.selectExpr("sentence", matching_swaps).selectExpr(
        "sentence", swapped, "share"
    )


def _build_training_rows(
    examples: DataFrame, features: list[str], config: TrainingConfig
) -> pa.Table:
    """Return distinct rows of sparse `inputs` (feature counts, then length and bias terms), `target` and `weight`.

    A counterfactual pair is modelled as the difference of its two logits, with a target of 0.5. These differences
    involve only identity-term features, so there are few distinct ones.
    """

    @F.arrow_udf("array<struct<key: smallint, value: float>>")
    def vectorise(batch_texts: pa.Array) -> pa.Array:
        chunks = []
        for batch in slice_text_batches([pa.record_batch({"text": batch_texts})]):
            occurrences = _count_features(*_extract_words(batch["text"]), features)
            dense = np.zeros((len(batch), len(features) + 2), np.float32)
            np.add.at(
                dense, (occurrences.texts, occurrences.places), occurrences.counts
            )
            dense[:, -2], dense[:, -1] = -occurrences.log_lengths, 1
            row_indices, feature_indices = dense.nonzero()
            entries = pa.StructArray.from_arrays(
                [pa.array(feature_indices, pa.int16()), dense[dense != 0]],
                ["key", "value"],
            )
            chunks.append(
                to_list_array(
                    entries, np.searchsorted(row_indices, np.arange(len(batch) + 1))
                )
            )
        return pa.concat_arrays(chunks)

    rows = examples.select(
        vectorise("text").alias("inputs"), "target", F.lit(1.0).alias("weight")
    )
    if config.counterfactual_weight and config.identity_terms:
        counterfactuals = _swap_identity_terms(examples, config.identity_terms)
        pairs = counterfactuals.select(
            vectorise("sentence").alias("a"), vectorise("swapped").alias("b"), "share"
        )
        difference = "map_zip_with(map_from_entries(a), map_from_entries(b), (key, x, y) -> nvl(x, 0F) - nvl(y, 0F))"
        pair_columns = to_columns(
            inputs=f"sort_array(filter(map_entries({difference}), gap -> gap.value != 0 AND gap.key < {len(features)}))",
            target="0.5D",
            weight=f"share * {config.counterfactual_weight}",
        )
        rows = rows.unionByName(pairs.select(*pair_columns))
    return (
        rows.groupBy("inputs", "target")
        .agg(*to_columns(weight="sum(weight)"))
        .orderBy("inputs", "target")
        .toArrow()
    )


def _run_coordinate_descent(rows: pa.Table, n_inputs: int, l2: float) -> list[float]:
    """Minimise the L2-regularised log loss by clipped coordinate-wise Newton steps. The intercept is returned last."""
    targets = rows["target"].to_numpy()
    sample_weights = rows["weight"].to_numpy()
    inputs = rows["inputs"].combine_chunks()
    feature_indices, values = (field.to_numpy() for field in inputs.flatten().flatten())
    order = np.argsort(feature_indices, kind="stable")
    split_points = np.searchsorted(feature_indices[order], np.arange(1, n_inputs))
    columns = [
        *zip(
            np.split(inputs.value_parent_indices().to_numpy()[order], split_points),
            np.split(values[order], split_points),
        )
    ]
    weights = np.zeros(n_inputs)
    logits = np.zeros(len(rows))
    for _ in range(MAX_EPOCHS):
        previous_probs = _sigmoid(logits)
        for i, (row_indices, column) in enumerate(columns):
            probs = _sigmoid(logits[row_indices])
            weighted_column = sample_weights[row_indices] * column
            penalty, lower_bound = (l2, 0) if i < n_inputs - 1 else (0, -np.inf)
            gradient = (
                weighted_column * (probs - targets[row_indices])
            ).sum() + penalty * weights[i]
            hessian = (
                (weighted_column * column * probs * (1 - probs)).sum() + penalty + 1e-3
            )
            step = max(np.clip(-gradient / hessian, -1, 1), lower_bound - weights[i])
            weights[i] += step
            logits[row_indices] += step * column
        if np.allclose(previous_probs, _sigmoid(logits), rtol=0, atol=1e-3):
            break
    return weights.tolist()


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a classifier on the full text of `documents`, joined on `doc_id` to `labels` with `toxic` set to 1 or 0.

    Other label values and null ids are ignored. Rows are deduplicated by id, keeping the last text in sort order; an
    id is toxic if any of its labels is 1. With no labels, or no toxic ones, the model predicts no text as toxic.
    """
    valid_labels = labels.select(
        *to_columns(doc_id=DOC_ID, target="double(toxic)")
    ).filter("target IN (0, 1)")
    matched_labels = valid_labels.join(
        texts(documents).select("doc_id"), "doc_id", "semi"
    )
    shuffled_labels = (
        matched_labels.groupBy("doc_id")
        .agg(*to_columns(target="max(target)"))
        .orderBy(F.xxhash64("doc_id"))
    )
    labelled = texts(documents).join(
        F.broadcast(shuffled_labels.limit(config.max_examples)), "doc_id"
    )
    with scratch(documents.sparkSession, "toxicity") as stage:
        examples = stage(
            labelled.groupBy("doc_id", "target")
            .agg(*to_columns(text="max(text)"))
            .drop("doc_id")
        )
        features = _select_features(examples, config, stage)
        rows = _build_training_rows(examples, features, config)
        [p95_spaces] = examples.selectExpr(
            "percentile(octet_length(text) - octet_length(replace(text, ' ')), 0.95)"
        ).first()
    *weights, length_penalty, intercept = (
        _run_coordinate_descent(rows, len(features) + 2, config.l2)
        if len(rows)
        else (0.0, -np.inf)
    )
    nonzero_weights = {
        feature: weight for feature, weight in zip(features, weights) if weight
    }
    return ToxicityModel(
        intercept,
        length_penalty,
        max(int(p95_spaces or 0) + 1, MIN_PASSAGE_WORDS),
        nonzero_weights,
    )


def _score_text(model: ToxicityModel, text: Column) -> Column:
    """Return the maximum toxicity probability across a text's passages."""
    features = [*model.weights]
    weights = np.array([*model.weights.values()])

    @F.arrow_udf("double")
    def predict_toxicity(batch_texts: pa.Array) -> pa.Array:
        max_logits = [np.empty(0)]
        for batch in slice_text_batches([pa.record_batch({"text": batch_texts})]):
            words, offsets = _extract_words(batch["text"])
            offsets, first_passages = _split_passages(offsets, model.passage_words)
            occurrences = _count_features(words, offsets, features)
            weighted_sums = np.bincount(
                occurrences.texts,
                weights[occurrences.places] * occurrences.counts,
                len(offsets) - 1,
            )
            max_logits.append(
                np.maximum.reduceat(
                    weighted_sums - model.allowance * occurrences.log_lengths,
                    first_passages,
                )
            )
        return pa.array(_sigmoid(model.intercept + np.concatenate(max_logits)))

    return predict_toxicity(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and `predicted` for every row of `documents`, including duplicates.

    The score depends only on the full text; `predicted` is 1 when it is at least 0.5. Null or empty text has no
    features, so it is scored from the intercept alone. Null ids are passed through.
    """
    scored = texts(documents).select(
        "doc_id", _score_text(model, F.col("text")).alias("score")
    )
    return scored.selectExpr("*", f"int(score >= {TOXICITY_THRESHOLD}) AS predicted")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts as toxic, keeping all columns.

    This is a narrow transformation with no shuffle, so `documents` may be a streaming DataFrame.
    """
    configure_arrow_batch_size(documents.sparkSession)
    return documents.filter(_score_text(model, F.expr(TEXT)) < TOXICITY_THRESHOLD)
