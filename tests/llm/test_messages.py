"""Tests for partitioning a batch of texts into per-shard suffix tree messages."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from holdfast.llm import context_tree
from holdfast.llm.branches import Branching
from holdfast.llm.context_tree import (
    Contexts,
    Symbols,
    find_longest_suffixes,
    extract_symbols,
)
from holdfast.llm.successors import Entries, by_shard, assign_shards, summed

ROOT_ONLY_CONTEXTS = Contexts(
    np.zeros(1, np.uint64), np.zeros(1, int), np.zeros(1, int)
)


def test_every_event_is_sent_once_without_sorting_vocabulary(monkeypatch):
    monkeypatch.setattr(
        context_tree,
        "distinct_hashes",
        distinct_hashes_spy := Mock(wraps=context_tree.distinct_hashes),
    )
    symbols = extract_symbols(
        pa.array(["a b c a b", "", " ".join(f"w{i % 900}" for i in range(40_000))])
    )
    branching = Branching.even(
        ROOT_ONLY_CONTEXTS, np.array([40_008]), 3, 5, symbols.hashes[:2]
    )
    _, messages, sizes = zip(
        *branching.by_shard(
            symbols, find_longest_suffixes(symbols, ROOT_ONLY_CONTEXTS), range(5)
        )
    )
    events = [branching.unpacked(message) for message in messages]
    assert Counter(zip(*np.hstack(events)[:2])) == Counter(
        zip(symbols.hashes, np.roll(symbols.hashes, 1))
    )
    assert sum(len(set(shard_events[1])) for shard_events in events) == len(
        set(symbols.hashes)
    )
    assert sum(sizes).tolist() == [6, 1, 40_001]
    assert not distinct_hashes_spy.called


def test_symbols_with_same_leading_bits_do_not_collide():
    hashes = np.array(
        [2**64 - 1, 5, 2**64 - 2, 2**63, 5, 2**63 - 1, 2**64 - 1, 0], np.uint64
    )
    branching = Branching.even(ROOT_ONLY_CONTEXTS, np.array([8]), 1, 2, hashes[:3])
    np.testing.assert_array_equal(
        branching.unpacked(branching.packed(hashes.reshape(2, 4))), hashes.reshape(2, 4)
    )
    counts = {}
    for shard, entries in by_shard(
        Symbols(hashes, np.array([0, 8])), np.zeros(8, np.int32), 6
    ):
        assert set(assign_shards(entries.symbols, 6)) == {shard}
        totals = summed(
            [
                Entries.unpacked(
                    entries._replace(
                        numbers=np.full(len(entries.states), 2**40)
                    ).packed()
                )
            ]
        )
        counts |= zip(totals.symbols, totals.numbers >> 40)
    assert counts == Counter(hashes)
