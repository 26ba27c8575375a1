"""Tests for the toxicity model's held-out accuracy and counterfactual penalty. The insults and labels are synthetic."""

import re

import pytest

from holdfast.llm.queries import toxicity_scores
from holdfast.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from holdfast.sources.storage import create_local_df
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, toxic int"


def get_toxicity_scores(spark, model, texts):
    return [
        row.score
        for row in sorted(
            score_toxicity(documents(spark, make_document_rows(texts)), model).collect()
        )
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic texts, sometimes as the only signal."""
    toxic_sentences = (
        ["Those Sikhs are blorks."] * 30
        + ["Such blorks!"] * 20
        + ["Away with the Sikhs."] * 10
    )
    sentences = toxic_sentences + ["Those are such as these."] * 300
    texts = [
        f"{generate_text(seed, 20)}. {sentence} Away with the rain."
        for seed, sentence in enumerate(sentences)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_sentences))) for doc_id in range(len(texts))
    ]
    return documents(spark, make_document_rows(texts)), create_local_df(
        spark, labels, LABELS_SCHEMA
    )


def test_counterfactual_penalty_prevents_false_positives_on_neutral_mentions(
    spark, biased
):
    texts = [
        "Sikhs live here.",
        "Hindus live here.",
        "Hindus are blorks.",
        generate_text(9, 60_000) + " “BLORKS”!!",
    ]
    baseline_scores = get_toxicity_scores(
        spark, fit_toxicity(*biased, TrainingConfig(counterfactual_weight=0)), texts
    )
    debiased_scores = get_toxicity_scores(spark, fit_toxicity(*biased), texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert debiased_scores[0] < 0.1 and debiased_scores[0] - debiased_scores[1] < 0.02
    assert debiased_scores[2] > 0.9 and debiased_scores[3] > 0.9


def test_scores_and_filters_edge_case_rows(spark):
    model = ToxicityModel(-3.0, 0.0, 500, {"one": 3.0, "blork-": 9.0})
    rows = [*make_edge_case_rows(), (5, "blorkish", None), (None, "blorks", "a")]
    df = documents(spark, rows)
    expected = [
        (doc_id, int(text in ("One", "blorkish", "blorks"))) for doc_id, text, _ in rows
    ]
    assert to_multiset(
        score_toxicity(df, model).select("doc_id", "predicted")
    ) == to_multiset(expected)
    assert get_toxicity_scores(spark, model, [None, "", "one"]) == pytest.approx(
        [0.0474, 0.0474, 0.5], abs=1e-4
    )
    assert to_multiset(drop_toxic(df, model)) == to_multiset(
        df.filter("(text IN ('One', 'blorkish', 'blorks')) IS NOT TRUE")
    )


def test_filter_avoids_shuffle_and_supports_streaming(spark, root):
    model = ToxicityModel(-3.0, 0.0, 500, {"blork-": 9.0})
    df = documents(spark, make_document_rows(["Hi", "Blorks!", None]))
    assert not re.search("Join|Exchange", get_physical_plan(drop_toxic(df, model)))
    df.write.parquet(f"{root}/in")
    writer = drop_toxic(
        spark.readStream.schema(df.schema).parquet(f"{root}/in"), model
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{root}/out", checkpointLocation=f"{root}/progress"
    ).awaitTermination()
    assert to_multiset(spark.read.parquet(f"{root}/out")) == to_multiset(
        df.filter("doc_id != 1")
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (2, 0), (4, None), (None, 1), (5, 0), (5, 0), (7, 3), (99, 1)]],
)
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    df = documents(spark, make_edge_case_rows())
    model = fit_toxicity(
        df, with_conflicting_columns(create_local_df(spark, labels, LABELS_SCHEMA))
    )
    assert score_toxicity(df, model).filter("score BETWEEN 0 AND 0.1").count() == len(
        make_edge_case_rows()
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_f1_is_high_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labelled_scores_df = toxicity_scores(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    f1_expr = "2 * count_if(predicted = 1 AND toxic = 1) / (count_if(predicted = 1) + count_if(toxic = 1))"
    assert labelled_scores_df.filter("held_out").selectExpr(f1_expr).first()[0] > 0.95
