"""End-to-end pipeline tests on inputs with known outcomes. The toxic text and card number are synthetic."""

import pytest

from corpus_pipeline import PIPELINE_STAGES, hide_personal_data, run
from holdfast.sources.storage import create_local_df, stage_as_table
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    generate_text,
)

CARD_NUMBER = "4111111111111111"
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60), "ab"[doc_id % 2]) for doc_id in range(100, 200)
]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 60)} blorks", "a") for doc_id in range(200, 220)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "a"),
    (301, make_near_duplicate(CLEAN_DOCS[1][1], 0, 1), "b"),
]


def write_input_tables(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in rows[::2]]
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_produces_expected_documents(spark, root):
    write_input_tables(
        spark,
        root,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            (400, f"{generate_text(400, 60)} {CARD_NUMBER}", "a"),
            *make_edge_case_rows(),
        ],
    )
    docs_df = spark.read.parquet(f"{root}/documents.parquet")
    input_columns, outputs = docs_df.columns, {}
    for name, stage in PIPELINE_STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage_as_table(stage(spark, docs_df, root), name)
        outputs[name] = docs_df.collect()

    def sorted_ids(rows):
        return sorted((row[0] for row in rows), key=str)

    expected_docs = [*CLEAN_DOCS, (400,), (None,), (4,), (5,), (5,)]
    assert sorted_ids(outputs["quality"]) == sorted_ids(
        [*expected_docs, *DUPLICATE_DOCS, (4,), (5,), *TOXIC_DOCS]
    )
    assert sorted_ids(outputs["toxicity"]) == sorted_ids(
        [*expected_docs, *DUPLICATE_DOCS, (4,), (5,)]
    )
    assert (
        sorted_ids(outputs["near_duplicates"])
        == sorted_ids(outputs["pseudonyms"])
        == sorted_ids(expected_docs)
    )
    (changed_row,) = set(outputs["pseudonyms"]) - set(outputs["near_duplicates"])
    assert changed_row.doc_id == 400 and CARD_NUMBER not in changed_row.text
    assert sorted_ids(
        row for row in outputs["packing"] if row.segment == 0
    ) == sorted_ids(expected_docs)


def test_pii_masking_recomputes_text_length(spark, root):
    rows = [(day, f"{day} May 1984", 10) for day in range(1, 10)] + [(10, None, None)]
    input_df = create_local_df(
        spark, rows, "doc_id bigint, text string, n_chars bigint"
    )
    masked_df = hide_personal_data(spark, input_df, root)
    masked_rows = masked_df.collect()
    assert masked_df.dtypes == input_df.dtypes
    assert all(row.n_chars == (row.text and len(row.text)) for row in masked_rows)
    assert {row.n_chars for row in masked_rows} - {10, None}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "none kept"])
def test_empty_or_fully_filtered_input_produces_no_rows(spark, root, rows):
    write_input_tables(spark, root, rows)
    assert run(spark, root).count() == 0
