"""Sharded successor counts (how often each symbol follows each context) and their smoothed probabilities.

Counts are sharded by successor symbol. A shard therefore holds its symbols' counts for a context and for
all of that context's suffixes, which is all that smoothing needs apart from the per-context totals.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import distinct_hashes, find_run_starts, stable_argsort
from holdfast.llm.context_tree import ROOT, Contexts, Symbols

ENTRIES_PER_BATCH = 2_000_000
# Hash prefix length, chosen to leave room for a state and a position in a single integer sort key.
_LEADING_BITS = 25


class Entries(NamedTuple):
    """Parallel arrays of symbol hashes, their preceding states, and either counts or positions (`numbers`)."""

    symbols: np.ndarray
    states: np.ndarray
    numbers: np.ndarray

    def only(self, selector: np.ndarray) -> "Entries":
        """Select entries by boolean mask or index array."""
        indices = np.flatnonzero(selector) if selector.dtype == bool else selector
        return Entries(*(column.take(indices) for column in self))

    def packed(self) -> bytes:
        """Serialise as compressed byte planes, which take a fraction of the shuffle space of raw arrays."""
        starts = find_run_starts(self.symbols)
        columns = np.diff(starts, append=len(self.symbols)), self.states, self.numbers
        byte_width = (
            int(max(column.max(initial=0) for column in columns)).bit_length() // 8 + 1
        )
        values = np.concatenate(
            columns, dtype=np.min_scalar_type(256**byte_width - 1), casting="unsafe"
        )
        planes = ((values >> 8 * plane).astype(np.uint8) for plane in range(byte_width))
        payload = b"".join([self.symbols.take(starts), *planes])
        return np.array(
            [len(starts), len(self.symbols), byte_width], "<i8"
        ).tobytes() + pa.compress(payload, "zstd", True)

    @classmethod
    def unpacked(cls, packed: bytes) -> "Entries":
        """Deserialise the output of `packed`."""
        num_runs, num_entries, byte_width = np.frombuffer(packed, "<i8", 3)
        payload = pa.decompress(
            packed[24:],
            8 * num_runs + byte_width * (num_runs + 2 * num_entries),
            "zstd",
        )
        *lower_planes, highest_plane = np.frombuffer(payload, np.uint8)[
            8 * num_runs :
        ].reshape(byte_width, -1)
        values = highest_plane.astype(np.min_scalar_type(256 ** int(byte_width) - 1))
        for plane in reversed(lower_planes):
            values <<= 8
            values |= plane
        run_lengths, states, numbers = (
            part.astype(np.int64)
            for part in np.split(values, [num_runs, num_runs + num_entries])
        )
        return cls(
            np.repeat(np.frombuffer(payload, np.uint64, num_runs), run_lengths),
            states,
            numbers,
        )


def _argsort_by_rank_and_state(ranks: np.ndarray, states: np.ndarray) -> np.ndarray:
    return stable_argsort(ranks << int(states.max(initial=0)).bit_length() | states)


def assign_shards(symbols: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each symbol to a shard by hash prefix, so that sorting by symbol also groups by shard."""
    return (symbols >> np.uint64(64 - _LEADING_BITS)).view(
        np.int64
    ) * num_shards >> _LEADING_BITS


def argsort_by_symbol(symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Return sort indices that make equal (symbol, state) pairs adjacent, barring hash prefix collisions."""
    return _argsort_by_rank_and_state(
        (symbols >> np.uint64(64 - _LEADING_BITS)).view(np.int64), states
    )


def by_shard(
    symbols: Symbols, states: np.ndarray, num_shards: int
) -> Iterator[tuple[int, Entries]]:
    """Split a batch's symbol occurrences by shard, in `argsort_by_symbol` order, with their states and positions."""
    hashes = symbols.hashes
    order = argsort_by_symbol(symbols.hashes, states)
    lower_bounds = -((-np.arange(num_shards) << _LEADING_BITS) // num_shards)
    starts = np.searchsorted(
        hashes,
        lower_bounds.view(np.uint64) << np.uint64(64 - _LEADING_BITS),
        sorter=order,
    )
    for shard, positions in enumerate(np.split(order, starts[1:])):
        if len(positions):
            yield shard, Entries(
                hashes.take(positions), states.take(positions), positions
            )


def sum_adjacent_counts(counts: Entries) -> Entries:
    """Sum the counts of adjacent entries with the same symbol and state."""
    starts = find_run_starts(counts.symbols, counts.states)
    return Entries(
        counts.symbols[starts],
        counts.states[starts],
        np.add.reduceat(counts.numbers, starts),
    )


def summed(parts: Iterable[Entries]) -> Entries:
    """Incrementally merge any number of partial counts into totals sorted by symbol and state."""

    def merge_counts(partials: list[Entries]) -> Entries:
        symbols, states, counts = map(np.concatenate, zip(*partials))
        starts = find_run_starts(symbols)
        _, ranks = distinct_hashes(symbols.take(starts))
        order = _argsort_by_rank_and_state(
            np.repeat(ranks, np.diff(starts, append=len(symbols))), states
        )
        return sum_adjacent_counts(Entries(symbols, states, counts).only(order))

    buffer, num_pending = [], 0
    for part in parts:
        buffer.append(part)
        num_pending += len(part.symbols)
        if num_pending > ENTRIES_PER_BATCH:
            buffer, num_pending = [merge_counts(buffer)], 0
    return merge_counts(buffer)


def propagate_suffix_counts(counts: Entries, contexts: Contexts) -> Entries:
    """Roll up counts from the longest matching contexts to all of their suffixes."""
    for depth in range(contexts.depth, 0, -1):
        at_depth = contexts.depths[counts.states] == depth
        parent_counts = Entries(
            counts.symbols[at_depth],
            contexts.parents[counts.states[at_depth]],
            counts.numbers[at_depth],
        )
        counts = summed([parent_counts, counts])
    return counts


class Smoothing(NamedTuple):
    """Smoothing parameters: each node's parent, its total and distinct successor counts, and the absolute discount."""

    parents: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    discount: float


class SymbolProbabilities(NamedTuple):
    """Symbol probabilities given the full context (`own`) and a suffix (`shorter`), and an in-vocabulary mask (`known`)."""

    own: np.ndarray
    shorter: np.ndarray
    known: np.ndarray


def _search_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Run `searchsorted` on only the range spanned by `values`, which is faster when they are clustered."""
    first, last = (
        np.searchsorted(sorted_array, np.array([values.min(), values.max()]))
        if len(values)
        else (0, 0)
    )
    return np.searchsorted(sorted_array[first:last], values) + first


class Shard:
    """A lookup index over one shard's sorted counts."""

    def __init__(self, counts: Entries):
        starts = find_run_starts(counts.symbols)
        # Append a sentinel that matches nothing, so every search stays in bounds.
        self._symbols = np.append(counts.symbols.take(starts), np.uint64(2**64 - 1))
        run_lengths = np.append(np.diff(starts, append=len(counts.symbols)), 1)
        self._codes = np.repeat(np.arange(len(run_lengths)) << 32, run_lengths)
        self._codes[:-1] |= counts.states
        self._codes[-1] = 2**63 - 1
        self._counts = np.append(counts.numbers, 0)
        self._at_root = np.append(
            counts.numbers.take(starts) * (counts.states.take(starts) == ROOT), 0
        )

    def _ranks(self, symbols: np.ndarray) -> np.ndarray:
        starts = find_run_starts(symbols)
        ranks = _search_sorted(self._symbols, symbols.take(starts))
        ranks[self._symbols.take(ranks) != symbols.take(starts)] = (
            len(self._symbols) - 1
        )
        return np.repeat(ranks, np.diff(starts, append=len(symbols)))

    def _found(self, ranks: np.ndarray, states: np.ndarray) -> np.ndarray:
        codes = ranks << 32 | states
        indices = _search_sorted(self._codes, codes)
        return self._counts.take(indices) * (self._codes.take(indices) == codes)

    def counts(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the count of each (symbol, state) pair, or 0 if it was never seen."""
        return self._found(self._ranks(symbols), states)

    def probabilities(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        suffixes: np.ndarray,
        smoothing: Smoothing,
        left_out: int = 0,
    ) -> SymbolProbabilities:
        """Compute each symbol's probability given its state and given a suffix of it, by interpolated absolute discounting.

        A node's discounted mass is redistributed according to its parent's distribution. The root uses add-one
        smoothing, with a single class for all unseen symbols. Pass `left_out=1` for leave-one-out estimates.
        """

        def interpolate(
            nodes: np.ndarray, ancestors: np.ndarray, ancestor_probs: np.ndarray
        ) -> np.ndarray:
            probs = ancestor_probs.copy()
            events = np.flatnonzero(nodes != ancestors)
            nodes, levels = nodes.take(events), []
            while len(events):
                levels.append((events, nodes))
                nodes = smoothing.parents.take(nodes)
                remaining = np.flatnonzero(nodes != ancestors.take(events))
                events = events.take(remaining)
                nodes = nodes.take(remaining)
            for events, nodes in reversed(levels):
                counts = self._found(ranks.take(events), nodes) - left_out
                backoff_mass = (
                    smoothing.discount
                    * (smoothing.distinct.take(nodes) - left_out * (counts == 0))
                    * probs.take(events)
                )
                probs[events] = (
                    np.maximum(counts - smoothing.discount, 0) + backoff_mass
                ) / (smoothing.totals.take(nodes) - left_out)
            return probs

        ranks = self._ranks(symbols)
        unigram_counts = self._at_root.take(ranks) - left_out
        unigram_probs = (unigram_counts + 1) / (
            smoothing.totals[ROOT] - left_out + smoothing.distinct[ROOT] + 1
        )
        suffix_probs = interpolate(
            suffixes, np.full_like(suffixes, ROOT), unigram_probs
        )
        return SymbolProbabilities(
            interpolate(states, suffixes, suffix_probs),
            suffix_probs,
            unigram_counts > 0,
        )
