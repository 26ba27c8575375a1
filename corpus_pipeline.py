"""Build training batches from raw documents: filter, deduplicate, pseudonymise and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns. Handling of nulls, duplicate rows and empty tables is defined by each stage's operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.packing import plan_batches
from holdfast.llm.pseudonyms import pseudonymise
from holdfast.llm.quality import drop_low_quality
from holdfast.llm.queries import (
    get_pseudonym_key,
    read_corpus_table,
    load_training_tokenizer,
)
from holdfast.llm.tokenising import count_tokens
from holdfast.llm.toxicity import drop_toxic, fit_toxicity
from holdfast.session import start_session
from holdfast.sources.files import new_temp_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) and whole sources where most fail."""
    return drop_low_quality(docs)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The classifier trains on all labelled documents in `sf_dir`, even those dropped earlier."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. Date pseudonyms can change the length, so `n_chars` is recomputed if present."""
    masked_df = pseudonymise(docs, get_pseudonym_key(spark))
    return masked_df.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every document to a training batch."""
    return plan_batches(count_tokens(docs, load_training_tokenizer(spark)))


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_copy),
    ("pseudonyms", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the last stage.

    Each stage's output is written to a new table `<out_dir>/<stage>` and read back, so the texts referenced by the
    batches are in `<out_dir>/pseudonyms`. `out_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    out_dir = out_dir or new_temp_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("out_dir", help="gets one table per stage")
    options = parser.parse_args()
    run(start_session("corpus-pipeline"), options.data_dir, options.out_dir)
