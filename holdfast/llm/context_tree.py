"""Build the contexts of a probabilistic suffix tree and match texts against them.

Symbols are words, plus an END marker after each text. END also precedes a text's first word, and no context
extends past it. A node's parent is its context without the oldest symbol; the root is the empty context.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.functions.sql import to_columns
from holdfast.llm.batches import distinct_hashes, slice_text_batches
from holdfast.llm.words import extend_hash, fingerprint_words
from holdfast.operators.arrays import iter_cache_blocks, reuse_freed_memory
from holdfast.sources.storage import scratch

END = np.uint64(0)
ROOT = 0
SLICE_BYTES = 4 << 20
HASH_PREFIX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Symbols:
    """Symbol `hashes` for a batch of texts, with the start offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def _numbered(self) -> tuple[np.ndarray, np.ndarray]:
        return distinct_hashes(self.hashes)

    @property
    def vocabulary(self) -> np.ndarray:
        """The distinct hashes, with END first. Computing them requires a sort."""
        return self._numbered[0]

    @property
    def places(self) -> np.ndarray:
        """The index of each symbol in `vocabulary`."""
        return self._numbered[1]


class Contexts(NamedTuple):
    """Tree nodes in topological order, starting with the root. Each key is the hash of a context."""

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    @property
    def depth(self) -> int:
        """The length of the longest context."""
        return int(self.depths.max())

    def only(self, mask: np.ndarray) -> "Contexts":
        """Filter the nodes by `mask` and reindex them. The mask must include the parent of every selected node."""
        return Contexts(
            self.keys[mask],
            (np.cumsum(mask) - 1)[self.parents[mask]],
            self.depths[mask],
        )

    def extended(self, new_nodes: "Contexts") -> "Contexts":
        """Return the tree with `new_nodes` appended after the existing nodes."""
        return Contexts(*map(np.concatenate, zip(self, new_nodes)))

    def beyond(self, first: "Contexts") -> "Contexts":
        """Return the nodes that were appended to `first` to form this tree."""
        return Contexts(*(column[len(first.keys) :] for column in self))


def extract_symbols(texts: pa.Array) -> Symbols:
    """Hash the words in a batch of texts and append an END marker to each text."""
    reuse_freed_memory()
    word_hashes, offsets = fingerprint_words(texts)
    return Symbols(
        np.insert(word_hashes, offsets[1:], END), offsets + np.arange(len(offsets))
    )


def _extend_contexts(
    symbols: Symbols, positions: np.ndarray, keys: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose contexts can be extended to `depth` symbols, with their extended keys."""
    extendable_indices = np.flatnonzero(
        symbols.hashes.take(positions - (depth - 1)) != END
    )
    positions = positions.take(extendable_indices)
    # For the first text, a negative index wraps around to the END marker of the last text.
    oldest_symbols = symbols.hashes.take(positions - depth)
    return positions, extend_hash(
        keys.take(extendable_indices) + np.uint64(depth - 1), oldest_symbols
    )


def _init_contexts(
    symbols: Symbols, vocabulary_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that follow the selected symbols, with those symbols' hashes as depth-1 context keys."""
    positions = np.flatnonzero(np.roll(vocabulary_mask.take(symbols.places), 1))
    return positions, symbols.hashes.take(positions - 1)


def hash_prefixes(hashes: np.ndarray) -> np.ndarray:
    """Return the top 16 bits of each hash as an index into a table of `HASH_PREFIX_BUCKETS` entries."""
    return (hashes >> np.uint64(48)).view(np.int64)


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def find_longest_suffixes(symbols: Symbols, contexts: Contexts) -> np.ndarray:
    """Return, for each symbol, the deepest node whose context precedes it."""
    hashes = symbols.hashes
    prefix_filter = np.zeros(HASH_PREFIX_BUCKETS, bool)
    prefix_filter[hash_prefixes(contexts.keys[contexts.depths == 1])] = True
    is_candidate = np.concatenate(
        [
            prefix_filter.take(hash_prefixes(hashes[block]))
            for block in iter_cache_blocks(len(hashes))
        ]
    )
    states = np.zeros(len(hashes), np.int32)
    positions = np.flatnonzero(np.roll(is_candidate, 1))
    keys = hashes.take(positions - 1)
    for depth in range(1, contexts.depth + 1):
        if depth > 1:
            positions, keys = _extend_contexts(symbols, positions, keys, depth)
        nodes = lookup_indices(keys, contexts.keys[1:]) + 1
        matched_indices = np.flatnonzero(nodes > 0)
        positions = positions.take(matched_indices)
        keys = keys.take(matched_indices)
        states[positions] = nodes.take(matched_indices)
    return states


def _find_local_frequent_contexts(
    symbols: Symbols, max_depth: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Yield the contexts that precede at least `share` of a batch's symbols. Only frequent contexts are extended."""

    def build_batch(
        depth: int, keys: np.ndarray, parents: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        hash_columns = {"key": keys.view(np.int64), "parent": parents.view(np.int64)}
        return pa.record_batch(
            {
                "depth": np.full(len(keys), depth, np.int32),
                **hash_columns,
                "count": counts,
            }
        )

    total, counts, root_keys = (
        len(symbols.places),
        np.bincount(symbols.places),
        np.zeros_like(symbols.vocabulary),
    )
    yield build_batch(0, root_keys[:1], root_keys[:1], np.array([total]))
    is_frequent = (counts >= share * total) & (max_depth > 0)
    yield build_batch(
        1, symbols.vocabulary[is_frequent], root_keys[is_frequent], counts[is_frequent]
    )
    positions, keys = _init_contexts(symbols, is_frequent)
    for depth in range(2, max_depth + 1):
        previous_keys = np.empty(total, np.uint64)
        previous_keys[positions] = keys
        positions, keys = _extend_contexts(symbols, positions, keys, depth)
        distinct_keys, key_indices = distinct_hashes(keys)
        counts = np.bincount(key_indices)
        is_frequent, parents = counts >= share * total, np.empty_like(distinct_keys)
        frequent_indices = np.flatnonzero(is_frequent.take(key_indices))
        positions, keys = positions.take(frequent_indices), keys.take(frequent_indices)
        parents[key_indices.take(frequent_indices)] = previous_keys.take(positions)
        yield build_batch(
            depth, distinct_keys[is_frequent], parents[is_frequent], counts[is_frequent]
        )


def find_frequent_contexts(
    texts_df: DataFrame, max_depth: int, min_share: float, min_count: int
) -> tuple[Contexts, np.ndarray]:
    """Build, in one pass, a tree of all contexts preceding at least `min_share` of symbols and `min_count` symbols.

    Each batch emits the contexts that reach half of `min_share` locally, so a summed count is underestimated by less
    than half the threshold. The tree may therefore include false positives, but has at most 2 / `min_share` contexts
    per depth, regardless of corpus size. Returns the tree and the summed counts; the root's symbol total is exact.
    """

    def count_local_contexts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            yield from _find_local_frequent_contexts(
                extract_symbols(batch["text"]), max_depth, min_share / 2
            )

    local_counts_df = texts_df.select("text").mapInArrow(
        count_local_contexts, "depth int, key bigint, parent bigint, count bigint"
    )
    with scratch(texts_df.sparkSession, "contexts") as stage:
        counts_df = stage(
            local_counts_df.groupBy("depth", "key", "parent").agg(
                *to_columns(count="sum(count)")
            )
        )
        total = sum(row["count"] for row in counts_df.filter("depth = 0").collect())
        count_threshold = max(min_share * total, min_count) - min_share / 2 * total
        nodes = counts_df.filter(f"depth > 0 AND count >= {count_threshold}").toArrow()
    nodes = nodes.sort_by([("depth", "ascending"), ("key", "ascending")])
    keys, parents, depths = (
        np.append(0, nodes[name].to_numpy()) for name in ("key", "parent", "depth")
    )
    parents = np.where(depths > 1, lookup_indices(parents, keys[1:]) + 1, ROOT)
    return Contexts(keys.view(np.uint64), parents, depths), np.append(
        total, nodes["count"].to_numpy()
    )
