"""Small synthetic text corpora for the tests."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.storage import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "kept",
    "node",
    "host",
    "n_tokens",
    "value",
    "words",
    "shard",
    "digits",
    "found",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random words that contain no digits."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeioulmnrs")
    return " ".join(
        "w" + str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of `text` with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str | None], source: str = "site"
) -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicates, and one id with two texts."""
    long_text = generate_text(1, 60_000)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c ", None),
        (None, generate_text(2, 40), "a"),
        (None, None, None),
        (4, long_text, "b"),
        (4, long_text, "b"),
        (5, generate_text(3, 30), None),
        (5, generate_text(3, 30), None),
        (5, generate_text(4, 25), "b"),
        (-6, "One", "b"),
        (7, "Été\xa0ÉTÉ 漢字 🙂\x00 it's  <|endoftext|>\n\n x", "b"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
        "0 AS `a.b`",
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text, source) DataFrame with extra columns that collide with the operators' internal names."""
    return with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
