"""Suffix tree branches: partition texts into shards by branch, then grow, prune and score each shard.

The trunk holds the few contexts that occur too often for a single task. Every other context belongs to a branch,
a subtree rooted at a child of the trunk. All events of a branch are routed to the same shard, so its counts
and totals there are exact. A shard's local node ids start after the trunk's.

Events are stored as the columns of a matrix. Row 0 holds each event's symbol, and row d the d-th preceding symbol.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import (
    distinct_hashes,
    sizes_to_offsets,
    find_run_starts,
    stable_argsort,
)
from holdfast.llm.context_tree import (
    END,
    HASH_PREFIX_BUCKETS,
    Contexts,
    Symbols,
    hash_prefixes,
    lookup_indices,
)
from holdfast.llm.successors import Entries, Shard, Smoothing, argsort_by_symbol
from holdfast.llm.words import extend_hash
from holdfast.operators.arrays import iter_cache_blocks, reuse_freed_memory


class Branching(NamedTuple):
    """Assigns branches to shards. Consecutive `bounds` delimit the shard range for each trunk node's branches.

    `codebook` maps each hash prefix to the hash of the most frequent word with that prefix. Messages encode those
    words by their prefix alone, and all other words by their full hash.
    """

    trunk: Contexts
    max_depth: int
    shards: int
    bounds: np.ndarray
    codebook: np.ndarray

    @classmethod
    def even(
        cls,
        trunk: Contexts,
        sizes: np.ndarray,
        max_depth: int,
        num_shards: int,
        word_hashes: np.ndarray,
    ) -> "Branching":
        """Balance shards by sizing each trunk node's range by the events that reach none of its trunk children.

        `word_hashes` populates the codebook and must be sorted by descending frequency.
        """
        loads = sizes - np.bincount(trunk.parents[1:], sizes[1:], len(sizes)).astype(
            np.int64
        )
        word_hashes = np.append(END, word_hashes)
        codebook = np.arange(HASH_PREFIX_BUCKETS, dtype=np.uint64) << np.uint64(48)
        prefixes, first_indices = np.unique(
            hash_prefixes(word_hashes), return_index=True
        )
        codebook[prefixes] = word_hashes[first_indices]
        return cls(
            trunk,
            max_depth,
            num_shards,
            sizes_to_offsets(loads) / max(loads.sum(), 1) * num_shards,
            codebook,
        )

    def _shards_of(self, symbols: Symbols, states: np.ndarray) -> np.ndarray:
        """Return the shard id of each event's branch, or -1 if its context cannot extend beyond its trunk state."""
        shard_ids = np.empty(len(states), np.int32)
        widths = np.diff(self.bounds) / 2.0**53
        for block in iter_cache_blocks(len(states)):
            block_states = states[block].astype(np.intp)
            depths = self.trunk.depths.take(block_states)
            context_starts = (
                np.arange(block.start, block.start + len(block_states)) - depths
            )
            branch_hashes = (
                symbols.hashes.take(context_starts - 1, mode="wrap") >> np.uint64(11)
            ).view(np.int64)
            shard_ids[block] = np.minimum(
                self.bounds.take(block_states)
                + branch_hashes * widths.take(block_states),
                self.shards - 1,
            )
            shard_ids[block][
                (depths == self.max_depth)
                | ((depths > 0) & (symbols.hashes.take(context_starts) == END))
            ] = -1
        return shard_ids

    def by_shard(
        self, symbols: Symbols, states: np.ndarray, shard_range: range
    ) -> Iterator[tuple[int, bytes, np.ndarray]]:
        """Yield (shard id, serialized events in text order, event count per text) for each non-empty shard in range."""
        shard_ids = self._shards_of(symbols, states)
        lags = np.arange(self.max_depth + 1)[:, None]
        indices = np.flatnonzero(
            (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
        )
        shard_ids = shard_ids.take(indices)
        order = stable_argsort(shard_ids)
        starts = np.searchsorted(
            shard_ids, np.array(shard_range, shard_ids.dtype), sorter=order
        )
        for shard_id, event_indices in zip(
            shard_range, map(indices.take, np.split(order, starts[1:]))
        ):
            if len(event_indices):
                # Symbols before the END marker that precedes a text are included, but never used in a context.
                events = symbols.hashes.take(event_indices - lags, mode="wrap")
                yield shard_id, self.packed(events), np.diff(
                    np.searchsorted(event_indices, symbols.offsets)
                )

    def packed(self, events: np.ndarray) -> bytes:
        """Serialize events as hash prefixes, a bitmap of codebook misses, and a six-byte XOR residual per miss."""
        prefixes = hash_prefixes(events.ravel())
        residuals = events.ravel() ^ self.codebook.take(prefixes)
        residuals = residuals.compress(is_miss := residuals != 0)
        parts = (
            residuals.astype("<u4"),
            (residuals >> np.uint64(32)).astype("<u2"),
            prefixes.astype("<u2"),
            np.packbits(is_miss),
        )
        return b"".join([np.array([len(residuals), len(prefixes)], "<i8"), *parts])

    def unpacked(self, message: bytes) -> np.ndarray:
        """Deserialize a message produced by `packed` into an event matrix."""
        num_misses, num_symbols = np.frombuffer(message, "<i8", 2)
        ends = np.cumsum([4 * num_misses, 2 * num_misses, 2 * num_symbols])
        low_bytes, middle_bytes, prefixes, miss_bitmap = np.split(
            np.frombuffer(message, np.uint8, offset=16), ends
        )
        events = self.codebook.take(prefixes.view("<u2"))
        miss_indices = np.flatnonzero(np.unpackbits(miss_bitmap).view(bool))
        events[miss_indices] ^= middle_bytes.view("<u2").astype(np.uint64) << np.uint64(
            32
        ) | low_bytes.view("<u4")
        return events.reshape(self.max_depth + 1, -1)


def _extend_contexts(
    events: np.ndarray, indices: np.ndarray, keys: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subset of event `indices` whose contexts can extend to `depth` symbols, and their extended keys."""
    if depth > 1:
        extendable = np.flatnonzero(events[depth - 1].take(indices) != END)
        indices = indices.take(extendable)
        keys = keys.take(extendable)
        return indices, extend_hash(
            keys + np.uint64(depth - 1), events[depth].take(indices)
        )
    return indices, events[depth].take(indices)


def _find_frequent_contexts(
    events: np.ndarray, trunk: Contexts, min_count: int
) -> tuple[Contexts, np.ndarray, np.ndarray]:
    """Return the trunk plus frequent contexts, distinct symbols, and a packed (symbol rank, node) per occurrence."""
    symbols, ranks = distinct_hashes(events[0])
    contexts = trunk
    pairs = [np.left_shift(ranks, 32, out=ranks)]
    indices = np.arange(len(ranks))
    keys = events[0]
    states = np.zeros(len(ranks), np.int32)
    for depth in range(1, len(events)):
        indices, keys = _extend_contexts(events, indices, keys, depth)
        distinct_keys, inverse = distinct_hashes(keys)
        nodes = np.zeros(len(distinct_keys), np.int64)
        parents = np.empty(len(distinct_keys), np.int32)
        positions = np.searchsorted(distinct_keys, trunk.keys)
        trunk_nodes = np.flatnonzero(
            (trunk.depths == depth)
            & (np.searchsorted(distinct_keys, trunk.keys, side="right") > positions)
        )
        nodes[positions[trunk_nodes]] = trunk_nodes
        new_positions = np.flatnonzero(
            (nodes == 0) & (np.bincount(inverse) >= min_count)
        )
        nodes[new_positions], parents[inverse] = len(contexts.keys) + np.arange(
            len(new_positions)
        ), states.take(indices)
        contexts = contexts.extended(
            Contexts(
                distinct_keys[new_positions],
                parents[new_positions],
                np.full(len(new_positions), depth),
            )
        )
        nodes = nodes.take(inverse)
        matched = np.flatnonzero(nodes > 0)
        indices = indices.take(matched)
        keys = keys.take(matched)
        nodes = nodes.take(matched)
        states[indices] = nodes
        pairs.append(ranks.take(indices) | nodes)
    return contexts, symbols, np.concatenate(pairs)


def grow_shard_contexts(
    messages: Iterable[bytes], branching: Branching, min_count: int
) -> tuple[Contexts, Entries]:
    """Return local contexts seen at least `min_count` times, and the shard's symbol counts for them and the trunk."""
    reuse_freed_memory()
    trunk = branching.trunk
    event_chunks = map(branching.unpacked, messages)
    contexts, symbols, pairs = _find_frequent_contexts(
        np.hstack(list(event_chunks)), trunk, min_count
    )
    pa.default_memory_pool().release_unused()
    pairs.sort()
    starts = find_run_starts(pairs)
    pairs, counts = pairs.take(starts), np.diff(starts, append=len(pairs))
    return contexts.beyond(trunk), Entries(
        symbols.take(pairs >> 32), pairs & (2**32 - 1), counts
    )


class BranchShard:
    """The trunk combined with one shard's local contexts (`own`).

    For trunk nodes, `counts` only needs the symbols that follow the local contexts, but with corpus-wide counts.
    """

    def __init__(
        self, trunk: Contexts, smoothing: Smoothing, own: Contexts, counts: Entries
    ):
        reuse_freed_memory()
        self._trunk = trunk
        self._first = len(trunk.keys)
        self._contexts = trunk.extended(own)
        self._counts, self._shard = counts, Shard(counts)
        totals, distinct = (
            np.bincount(counts.states, weights, len(self._contexts.keys))
            for weights in (counts.numbers, None)
        )
        totals[: self._first], distinct[: self._first] = (
            smoothing.totals,
            smoothing.distinct,
        )
        self._smoothing = Smoothing(
            self._contexts.parents, totals, distinct, smoothing.discount
        )
        self._levels = [
            np.flatnonzero(self._contexts.depths == depth)
            for depth in range(self._contexts.depth + 1)
        ]
        self._stems = np.arange(len(totals))
        for _ in range(self._contexts.depth):
            self._stems = np.where(
                self._stems < self._first,
                self._stems,
                self._contexts.parents[self._stems],
            )

    def _ratios(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        suffixes: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        context_probs, suffix_probs, _ = self._shard.probabilities(
            symbols, states, suffixes, self._smoothing, left_out
        )
        return context_probs / suffix_probs

    def pruned(self, min_divergence: float) -> tuple[Contexts, Entries, np.ndarray]:
        """Prune local contexts, keeping those that reach `min_divergence` or are a suffix of one that does.

        Returns the retained contexts, the remaining counts, and the trunk nodes that are suffixes of retained contexts.
        """
        contexts = self._contexts
        is_retained = np.zeros(len(self._contexts.keys), bool)
        is_local = np.arange(len(is_retained)) >= self._first
        for depth in range(contexts.depth, 0, -1):
            is_at_depth = contexts.depths == depth
            is_candidate = is_local & is_at_depth & ~is_retained
            symbols, states, frequencies = self._counts.only(
                is_candidate[self._counts.states]
            )
            gains = frequencies * np.log(
                self._ratios(symbols, states, contexts.parents[states], left_out=1)
            )
            is_retained |= is_candidate & (
                np.bincount(states, gains, len(is_candidate))
                >= min_divergence * self._smoothing.totals
            )
            is_retained[contexts.parents[is_retained & is_at_depth]] = True
        keep_mask = is_retained | ~is_local
        counts = self._counts.only(keep_mask[self._counts.states])
        reindexed_counts = counts._replace(
            states=(np.cumsum(keep_mask) - 1)[counts.states]
        )
        return (
            contexts.only(keep_mask).beyond(self._trunk),
            reindexed_counts,
            np.flatnonzero(is_retained & ~is_local),
        )

    def gains(self, events: np.ndarray) -> np.ndarray:
        """Return each event's log10 probability gain from its longest context relative to its longest trunk context.

        For a symbol never seen after the branch, the gain is the backoff weight, regardless of its trunk counts.
        """
        states = np.zeros(events.shape[1], np.int64)
        indices = np.arange(len(states))
        keys = np.zeros(len(states), np.uint64)
        for depth, level_nodes in enumerate(self._levels[1:], 1):
            indices, keys = _extend_contexts(events, indices, keys, depth)
            positions = lookup_indices(keys, self._contexts.keys[level_nodes])
            matched = np.flatnonzero(positions >= 0)
            indices = indices.take(matched)
            keys = keys.take(matched)
            states[indices] = level_nodes.take(positions.take(matched))
        gains = np.zeros(len(states))
        indices = np.flatnonzero(states >= self._first)
        # Sort events in the same order as the counts: lookups are faster, and duplicate events need only one.
        symbols = events[0].take(indices)
        states = states.take(indices)
        order = argsort_by_symbol(symbols, states)
        symbols = symbols.take(order)
        states = states.take(order)
        starts = find_run_starts(symbols, states)
        symbols = symbols.take(starts)
        states = states.take(starts)
        ratios = np.empty(len(starts))
        for block in iter_cache_blocks(len(starts)):
            ratios[block] = self._ratios(
                symbols[block], states[block], self._stems.take(states[block])
            )
        gains[indices.take(order)] = np.log10(ratios).repeat(
            np.diff(starts, append=len(indices))
        )
        return gains
