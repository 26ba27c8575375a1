"""Batch tokenisation of text, with a per-task cache so that each distinct piece of text is encoded once."""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from holdfast.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    flatten_bytes,
    slice_text_batches,
)
from holdfast.llm.corpus import texts

TOKEN_IDS_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 48 << 20
PIECES_PER_BATCH = 4096

_ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")
# Byte-level vocabularies map printable bytes to their Latin-1 characters, and all other bytes to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class IdColumns(NamedTuple):
    """Output columns that an operator derives from token id lists, in the task that holds the ids.

    Computing them there avoids serialising the ids through the JVM and starting a second Python worker per task.
    """

    schema: str
    of: Callable[[pa.ListArray], dict[str, pa.Array]]


TOKEN_IDS = IdColumns("token_ids array<int>", lambda ids: {"token_ids": ids})


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


class PieceCache:
    """Cache of token ids by text piece. It is cleared when it exceeds `CACHE_BYTES`."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], TOKEN_IDS_TYPE
        )

    def _places(self, unique_pieces: pa.Array) -> np.ndarray:
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._clear()
        # Building the hash table from the batch and probing it with the cache is cheaper than the reverse.
        batch_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        chunks = (
            misses[i : i + PIECES_PER_BATCH].cast(pa.large_string())
            for i in range(0, len(misses), PIECES_PER_BATCH)
        )
        encoded = (
            [*map(self._encode, chunk.to_numpy(zero_copy_only=False))]
            for chunk in chunks
        )
        ids = [
            to_list_array(
                np.fromiter(chain(*id_lists), np.int32),
                sizes_to_offsets([*map(len, id_lists)]),
            )
            for id_lists in encoded
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *ids])
        return cache_indices

    def encode(
        self, content: np.ndarray, cuts: np.ndarray, text_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids. UTF-8 `content` is split at `cuts`, which must include all text boundaries."""
        pieces = to_binary_array(content, cuts).dictionary_encode()
        cache_indices = self._places(pieces.dictionary)[pieces.indices.to_numpy()]
        ids, offsets = flatten_lists(self._ids.take(cache_indices))
        return to_list_array(ids, offsets[np.searchsorted(cuts, text_offsets)])


def _splits_like_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_safe_split_points(
    content: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokeniser splits regardless of the surrounding text.

    These are between an ASCII letter and an ASCII non-letter, before a space or line feed that follows a visible
    character, before a space that precedes one, and after a single line feed between two visible characters.
    """
    is_ascii = content < 0x80
    is_letter = ((content | 0x20) >= ord("a")) & ((content | 0x20) <= ord("z"))
    # No whitespace character has a UTF-8 lead byte in the range C3 to DF.
    is_visible = ((content > 0x20) & (content < 0x7F)) | (
        (content >= 0xC3) & (content <= 0xDF)
    )
    is_space = content == ord(" ")
    is_line_feed = content == ord("\n")
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-1] = (is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]) | (
        is_visible[:-1] & (is_space | is_line_feed)[1:]
    )
    is_split[:-2] |= is_space[:-1] & is_visible[1:]
    is_split[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


class BroadcastTokenizer:
    """A `tokenizers` tokenizer, loaded from a file on the driver and broadcast to the executors.

    The tokenizer adds no special tokens and encodes their strings as plain text. `end_id` is appended to each document.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._by_pieces = _splits_like_byte_level(json.loads(definition))
        self._definition: Broadcast[str] = spark.sparkContext.broadcast(definition)

    def _cache(self) -> PieceCache:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        apply_merges = tokenizer.model.tokenize

        def encode_piece(piece: str) -> list[int]:
            # Fast path: a single word is a single pre-token, and applying the merges directly is three times as fast.
            if self._by_pieces and _ONE_WORD.fullmatch(piece):
                return [
                    token.id
                    for token in apply_merges(
                        piece.encode().decode("latin-1").translate(_BYTE_ALPHABET)
                    )
                ]
            return tokenizer.encode(piece, add_special_tokens=False).ids

        return PieceCache(encode_piece)

    def encoded(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode batches of `doc_id` and `text` into batches of `doc_id` and `token_ids`. Runs inside a task."""
        cache = None
        for batch in slice_text_batches(batches):
            cache = cache or self._cache()
            content, offsets = flatten_bytes(batch["text"])
            split_points = (
                _find_safe_split_points(content, offsets)
                if self._by_pieces
                else np.unique(offsets)
            )
            ids, offsets = flatten_lists(cache.encode(content, split_points, offsets))
            ids_with_eos = to_list_array(
                np.insert(ids, offsets[1:], self.end_id),
                offsets + np.arange(len(offsets)),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids_with_eos}
            )


def tokenise(documents: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row. Null or empty text yields only the end-of-document id."""
    return texts(documents).mapInArrow(
        tokenizer.encoded, "doc_id bigint, token_ids array<int>"
    )


def count_tokens(documents: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Like `tokenise`, but return `n_tokens` instead of the token ids."""

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in tokenizer.encoded(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": pc.list_value_length(batch["token_ids"]),
                }
            )

    return texts(documents).mapInArrow(
        count_batch_tokens, "doc_id bigint, n_tokens int"
    )
