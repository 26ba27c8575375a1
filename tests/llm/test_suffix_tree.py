"""Tests for the sharded suffix tree against a dictionary-based reference implementation."""

import math
import random
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from holdfast.llm import suffix_tree
from holdfast.llm.queries import language_model_scores
from holdfast.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree, score_texts
from holdfast.sources.storage import SHUFFLE_CLEANUP_SETTING
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_table_rows


class ReferenceSuffixTree:
    def __init__(self, texts, config):
        self.growth = config
        self.after = defaultdict(Counter)
        for context, symbol in (event for text in texts for event in self.events(text)):
            for start in range(len(context) + 1):
                self.after[context[start:]][symbol] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        frequent_contexts = (
            context
            for context, total in self.totals.items()
            if context and total >= config.min_count
        )
        divergent_contexts = (
            context
            for context in frequent_contexts
            if self.divergence(context) >= config.min_divergence
        )
        self.retained = {()} | {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }

    def events(self, text):
        symbols = [None, *split_lowercase_words(text), None]
        return [
            (tuple(symbols[max(0, i - self.growth.max_depth) : i]), symbols[i])
            for i in range(1, len(symbols))
        ]

    def chance(self, context, symbol, n_held_out=0):
        count = self.after[context][symbol] - n_held_out
        total = self.totals[context] - n_held_out
        if not context:
            return (count + 1) / (total + len(self.after[()]) + 1)
        backoff_mass = self.growth.discount * (
            len(self.after[context]) - (n_held_out and not count)
        )
        return (
            max(count - self.growth.discount, 0)
            + backoff_mass * self.chance(context[1:], symbol, n_held_out)
        ) / total

    def divergence(self, context):
        gains = (
            count
            * math.log(
                self.chance(context, symbol, 1) / self.chance(context[1:], symbol, 1)
            )
            for symbol, count in self.after[context].items()
        )
        return sum(gains) / self.totals[context]

    def state(self, context):
        return context if context in self.retained else self.state(context[1:])

    def scored(self, doc_id, text):
        events = self.events(text)
        return {
            "doc_id": doc_id,
            "n_tokens": len(events),
            "n_known": sum(symbol in self.after[()] for _, symbol in events),
            "train_tokens": self.totals[()],
            "base_score": sum(
                math.log10(self.chance((), symbol)) for _, symbol in events
            ),
            "score": sum(
                math.log10(self.chance(self.state(context), symbol))
                for context, symbol in events
            ),
        }


def patterned(seed):
    """Generate text in which `the` is very frequent and the word after `x y` depends on the word before them."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(
            ["A x y one", "b x y two", "the the the", f"rare{seed % 70}"], k=seed % 30
        )
    )


def test_matches_reference_with_small_shards_and_skewed_contexts(spark):
    config = SuffixTreeConfig(symbols_per_shard=700)
    training = make_document_rows([None, *map(patterned, range(300))])
    rows = make_edge_case_rows() + make_document_rows(map(patterned, range(280, 340)))
    tree = fit_suffix_tree(documents(spark, training), config)
    reference = ReferenceSuffixTree([row[1] for row in training], config)
    assert ("a", "x", "y") in reference.retained and (
        "one",
        "a",
        "x",
    ) not in reference.retained
    assert max(map(len, tree.routing.further.values())) > 1
    assert_same_rows(
        score_texts(documents(spark, rows), tree),
        [reference.scored(*row[:2]) for row in rows],
    )
    for context in reference.retained:
        assert sum(
            reference.chance(context, symbol)
            for symbol in [*reference.after[()], "unseen"]
        ) == pytest.approx(1)


def test_retains_context_with_low_relative_frequency(spark):
    training = ["tick tock " * 5000] * 100 + ["a x y one", "b x y two"] * 8
    rows = make_document_rows(["a x y one", "a x y two", "b x y tock", "x y unseen"])
    tree = fit_suffix_tree(documents(spark, make_document_rows(training)))
    reference = ReferenceSuffixTree(training, SuffixTreeConfig())
    assert ("a", "x", "y") in reference.retained and reference.totals[
        "a", "x", "y"
    ] < 1e-5 * reference.totals[()]
    assert_same_rows(
        score_texts(documents(spark, rows), tree),
        [reference.scored(*row[:2]) for row in rows],
    )


@pytest.mark.parametrize("symbols_per_shard", [1500, 20_000, 4_000_000])
def test_scores_are_independent_of_shard_size(spark, symbols_per_shard):
    config = SuffixTreeConfig(
        max_depth=4,
        min_count=3,
        min_divergence=0.2,
        symbols_per_shard=symbols_per_shard,
    )
    rows = make_document_rows(
        f"{generate_text(seed, 20, 6)} {patterned(seed % 9)} {generate_text(seed % 40, 8, 200)}"
        for seed in range(300)
    )
    tree = fit_suffix_tree(documents(spark, rows[60:]), config)
    reference = ReferenceSuffixTree([row[1] for row in rows[60:]], config)
    rows += make_document_rows(generate_text(seed, 50, 220) for seed in range(500, 530))
    assert_same_rows(
        score_texts(documents(spark, rows), tree),
        [reference.scored(*row[:2]) for row in rows],
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def test_multi_pass_run_matches_reference_and_cleans_up_shuffle_files(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "WAVE_SYMBOLS", 3000)
    monkeypatch.setattr(suffix_tree, "WAVE_BYTES", 100)
    monkeypatch.setattr(suffix_tree, "MOST_SCORING_WAVES", 3)
    training = make_document_rows(map(patterned, range(200)))
    rows = make_edge_case_rows() + 2 * make_document_rows(
        map(patterned, range(180, 240))
    )
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    reference = ReferenceSuffixTree([row[1] for row in training], SuffixTreeConfig())
    tree = fit_suffix_tree(documents(spark, training))
    existing_files = list_shuffle_files(spark)
    scores_df = score_texts(documents(spark, rows), tree)
    assert_same_rows(scores_df, [reference.scored(*row[:2]) for row in rows])
    assert [
        len({Path(file).parent for file in df.inputFiles()})
        for df in (tree.branches, scores_df)
    ] == [2, 3]
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files


@pytest.mark.parametrize(
    "training", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_handles_edge_case_training_data(spark, training):
    tree = fit_suffix_tree(documents(spark, training))
    reference = ReferenceSuffixTree([row[1] for row in training], SuffixTreeConfig())
    assert_same_rows(
        score_texts(documents(spark, make_edge_case_rows()), tree),
        [reference.scored(*row[:2]) for row in make_edge_case_rows()],
    )
    assert score_texts(documents(spark, []), tree).count() == 0


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small):
    rows = read_table_rows(small, "documents")
    held_out = {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in rows
    }
    reference = ReferenceSuffixTree(
        [row["text"] for row in rows if not held_out[row["doc_id"]]], SuffixTreeConfig()
    )
    expected = [
        reference.scored(row["doc_id"], row["text"])
        | {"held_out": held_out[row["doc_id"]]}
        for row in rows
    ]
    assert_same_rows(language_model_scores(spark, small), expected)
    assert (
        sum(row["score"] - row["base_score"] for row in expected if row["held_out"]) > 0
    )
