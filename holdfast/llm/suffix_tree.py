"""Fit a word-level probabilistic suffix tree to a corpus and score texts with it.

There is no cap on contexts or successors: all counts are exact, cover the whole corpus, and are stored in
two sharded tables. Every task has a copy of the trunk, the few contexts too frequent for one task. Their counts are
sharded by successor symbol, and a shard skewed by a very common word is split across several lanes (one task each).
All other contexts are sharded by branch, along with their counts. Where a context is stored does not affect scores.

Each batch of texts sends one compact message to each shard. Trunk shards respond with trunk-only scores,
and branch shards with the score adjustments contributed by longer contexts.

In total, the messages are several times larger than the texts. They are therefore sent in waves (subsets of shards
when fitting, subsets of texts when scoring), and each wave's shuffle files are released before the next starts.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from holdfast.functions.sql import to_columns
from holdfast.llm.batches import (
    to_list_array,
    flatten_lists,
    offsets_to_row_indices,
    find_run_starts,
    slice_text_batches,
)
from holdfast.llm.branches import BranchShard, Branching, grow_shard_contexts
from holdfast.llm.context_tree import (
    END,
    ROOT,
    SLICE_BYTES,
    Contexts,
    find_frequent_contexts,
    find_longest_suffixes,
    extract_symbols,
)
from holdfast.llm.corpus import texts
from holdfast.llm.successors import (
    Entries,
    Shard,
    Smoothing,
    by_shard,
    assign_shards,
    summed,
    sum_adjacent_counts,
    propagate_suffix_counts,
)
from holdfast.sources.storage import scratch, shuffles_released, stage_as_table

COUNTS_SCHEMA = "shard bigint, lane bigint, entries binary"
SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
SUMS_PER_BATCH = 1_000_000
# Requests are processed in batches of this many events, since lookups are faster with better locality.
EVENTS_PER_BATCH = 250_000

# Minimum relative frequency of candidates for the trunk and for short word codes. Does not affect results.
COMMON_SHARE = 1e-5
# Branch shards per trunk shard. More are needed because events take more space than counts.
BRANCH_SHARDS = 2
# A context belongs to the trunk if at most this many contexts of its size would fit in a branch shard.
BRANCHES_PER_SHARD = 8
# Single-wave capacity for fitting and scoring. Each wave rescans the texts, so the wave count is sublinear and capped.
WAVE_SYMBOLS, MOST_FITTING_WAVES = 16_000_000, 4
WAVE_BYTES, MOST_SCORING_WAVES = 32 << 20, 16


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Pruning and smoothing settings for a suffix tree.

    A context has at most `max_depth` symbols. It must occur at least `min_count` times, regardless of corpus size,
    and its successor distribution must diverge from its parent's by at least `min_divergence` nats per symbol.
    """

    max_depth: int = 3
    min_count: int = 8
    min_divergence: float = 0.02
    discount: float = 0.9
    symbols_per_shard: int = 4_000_000

    def __post_init__(self):
        if not (self.min_count >= 2 and 0 < self.discount <= 1):
            raise ValueError("min_count must be at least 2 and discount in (0, 1]")


@dataclass(frozen=True)
class Routing:
    """Maps shards to lanes (one task each). A shard's default lane is its id; skewed shards get more in `further`."""

    shards: int
    further: dict[int, range]

    @property
    def width(self) -> int:
        """The total number of lanes."""
        return self.shards + sum(map(len, self.further.values()))

    def lanes(self, shard: int) -> list[int]:
        """Return all lanes assigned to a shard."""
        return [shard, *self.further.get(shard, ())]

    def address(self, shard: int) -> dict[str, list[int]]:
        """Return the routing columns for the current task's message to a shard. Task retries pick the same lane."""
        lanes = self.lanes(shard)
        return {
            "shard": [shard],
            "lane": [lanes[TaskContext.get().partitionId() % len(lanes)]],
        }


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree. `states` maps each trunk context to its longest retained suffix.

    `smoothing`, `routing` and `counts` also describe the trunk. `branches` holds all other retained contexts.
    """

    branching: Branching
    states: np.ndarray
    smoothing: Smoothing
    routing: Routing
    counts: DataFrame
    branches: DataFrame


def _partition_by_lane(messages: DataFrame, lanes: int) -> DataFrame:
    """Repartition to one partition per lane, without coalescing: messages are small but expensive to process."""
    return messages.repartitionById(lanes, (messages.lane % lanes).cast("int"))


def _default_lane_columns(shard: int) -> dict[str, list[int]]:
    return {"shard": [shard], "lane": [shard]}


def _build_routing(contexts: Contexts, sizes: np.ndarray, num_shards: int) -> Routing:
    # Depth-1 contexts are the frequent words, keyed by their word hashes.
    loads, is_word = Counter(), contexts.depths == 1
    for shard, size in zip(
        assign_shards(contexts.keys[is_word], num_shards).tolist(),
        sizes[is_word].tolist(),
    ):
        loads[shard] += size * num_shards / sizes[ROOT]
    extra_lanes = {shard: int(load) for shard, load in loads.items() if load >= 1}
    bounds = pairwise(accumulate(extra_lanes.values(), initial=num_shards))
    return Routing(
        num_shards, {shard: range(*lanes) for shard, lanes in zip(extra_lanes, bounds)}
    )


def _group_messages(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Lazily group the rows of sorted batches by `keys`, yielding each row as a single-row batch."""
    rows = (
        (tuple(key.values()), batch.slice(row_index, 1))
        for batch in batches
        for row_index, key in enumerate(batch.select(keys).to_pylist())
    )
    return (
        (key, map(itemgetter(1), group)) for key, group in groupby(rows, itemgetter(0))
    )


def _batch_messages(
    messages: Iterable[pa.RecordBatch], branching: Branching
) -> Iterator[list[tuple[pa.RecordBatch, np.ndarray]]]:
    """Yield lists of (message, unpacked events) pairs with about `EVENTS_PER_BATCH` events per list."""
    buffer, num_events = [], 0
    for message in messages:
        buffer.append(
            (message, events := branching.unpacked(message["entries"][0].as_py()))
        )
        num_events += events.shape[1]
        if num_events >= EVENTS_PER_BATCH:
            yield buffer
            buffer, num_events = [], 0
    if buffer:
        yield buffer


def _unpack_entries(message: pa.RecordBatch) -> Entries:
    return Entries.unpacked(message["entries"][0].as_py())


def _contexts(message: pa.RecordBatch) -> Contexts:
    return Contexts(*Entries.unpacked(message["contexts"][0].as_py()))


def _count_successors(
    corpus: DataFrame, contexts: Contexts, routing: Routing
) -> DataFrame:
    """Return one row of successor counts per shard, pre-aggregating first per batch and then per lane."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            symbols = extract_symbols(batch["text"])
            for shard, entries in by_shard(
                symbols, find_longest_suffixes(symbols, contexts), routing.shards
            ):
                counts = sum_adjacent_counts(
                    entries._replace(numbers=np.ones_like(entries.numbers))
                )
                yield pa.record_batch(
                    routing.address(shard) | {"entries": [counts.packed()]}
                )

    def aggregate_by_lane(
        parts: DataFrame, finalise: Callable[[Entries], Entries]
    ) -> DataFrame:
        def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (shard,), messages in _group_messages(batches, "shard"):
                counts = finalise(summed(map(_unpack_entries, messages)))
                yield pa.record_batch(
                    {"shard": [shard], "lane": [shard], "entries": [counts.packed()]}
                )

        return _partition_by_lane(parts, routing.width).mapInArrow(
            merge_counts, COUNTS_SCHEMA
        )

    lane_counts = aggregate_by_lane(
        corpus.select("text").mapInArrow(count_batches, COUNTS_SCHEMA),
        lambda counts: counts,
    )
    return aggregate_by_lane(
        lane_counts, lambda counts: propagate_suffix_counts(counts, contexts)
    )


def _sum_by_node(
    counts: DataFrame,
    nodes: int,
    metrics_fn: Callable[[Entries], list[np.ndarray]],
    kind: str,
) -> np.ndarray:
    """Compute two metrics per entry and sum them by state across all shards."""

    def sum_metrics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in map(Entries.unpacked, batch["entries"].to_pylist()):
                metrics = pa.table(
                    [entries.states, *metrics_fn(entries)], ["node", "a", "b"]
                )
                yield from metrics.group_by("node", False).aggregate(
                    [("a", "sum"), ("b", "sum")]
                ).to_batches()

    sums = (
        counts.mapInArrow(sum_metrics, f"node bigint, a_sum {kind}, b_sum {kind}")
        .groupBy("node")
        .sum("a_sum", "b_sum")
    )
    node_ids, *columns = (column.to_numpy() for column in sums.toArrow().columns)
    dense = np.zeros((2, nodes), columns[0].dtype)
    dense[:, node_ids] = columns
    return dense


def _replicate_to_lanes(counts: DataFrame, routing: Routing) -> DataFrame:
    def replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), (message,) in _group_messages(batches, "shard"):
            yield from (
                message.set_column(1, "lane", pa.array([lane]))
                for lane in routing.lanes(shard)
            )

    return counts.mapInArrow(replicate, COUNTS_SCHEMA)


def _colocate_with_tables(
    requests: DataFrame, tables: DataFrame, lanes: int
) -> DataFrame:
    # A shard's lookup table row has a null origin, so it sorts before the requests for that shard.
    return _partition_by_lane(
        requests.unionByName(tables, allowMissingColumns=True), lanes
    ).sortWithinPartitions("origin")


def _grow_branches(
    corpus: DataFrame, branching: Branching, wave: range, min_count: int
) -> DataFrame:
    """Build one row per shard in the wave with its `contexts`, their counts, and the trunk counts to fetch (`wanted`)."""

    def emit_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            symbols = extract_symbols(batch["text"])
            for shard, events, _ in branching.by_shard(
                symbols, find_longest_suffixes(symbols, branching.trunk), wave
            ):
                yield pa.record_batch(
                    _default_lane_columns(shard) | {"entries": [events]}
                )

    def grow_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), messages in _group_messages(batches, "shard"):
            contexts, counts = grow_shard_contexts(
                (message["entries"][0].as_py() for message in messages),
                branching,
                min_count,
            )
            in_branch = counts.states >= len(branching.trunk.keys)
            parts = {
                "entries": counts.only(in_branch),
                "contexts": Entries(*contexts),
                "wanted": counts.only(~in_branch),
            }
            yield pa.record_batch(
                _default_lane_columns(shard)
                | {name: [part.packed()] for name, part in parts.items()}
            )

    events = _partition_by_lane(
        corpus.select("text").mapInArrow(emit_events, COUNTS_SCHEMA), len(wave)
    )
    return events.mapInArrow(
        grow_shards, f"{COUNTS_SCHEMA}, contexts binary, wanted binary"
    )


def _fetch_trunk_counts(
    branches: DataFrame, counts: DataFrame, routing: Routing
) -> DataFrame:
    """Look up the counts that each branch shard needs from each trunk shard."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (origin,), (message,) in _group_messages(batches, "shard"):
            requested = _unpack_entries(message)
            shards = assign_shards(requested.symbols, routing.shards)
            for indices in np.split(
                np.arange(len(shards)), find_run_starts(shards)[1:]
            ):
                request = {
                    "entries": [requested.only(indices).packed()],
                    "origin": [origin],
                }
                yield pa.record_batch(
                    _default_lane_columns(int(shards[indices[0]])) | request
                )

    def handle_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, messages in _group_messages(batches, "shard"):
            shard = Shard(_unpack_entries(next(messages)))
            for request in messages:
                symbols, states, _ = _unpack_entries(request)
                result = Entries(symbols, states, shard.counts(symbols, states))
                yield pa.record_batch(
                    _default_lane_columns(request["origin"][0].as_py())
                    | {"entries": [result.packed()]}
                )

    requests = branches.selectExpr("shard", "wanted AS entries").mapInArrow(
        build_requests, f"{COUNTS_SCHEMA}, origin bigint"
    )
    return _colocate_with_tables(requests, counts, routing.shards).mapInArrow(
        handle_requests, COUNTS_SCHEMA
    )


def _prune_branches(
    parts: DataFrame,
    branching: Branching,
    wave: range,
    smoothing: Smoothing,
    min_divergence: float,
) -> DataFrame:
    """Prune branch shards using the fetched trunk counts. Return the retained contexts and their trunk ancestors (`stems`)."""

    def prune_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), (*messages,) in _group_messages(batches, "shard"):
            (shard_contexts,) = (
                _contexts(message)
                for message in messages
                if not message["contexts"].null_count
            )
            branch_shard = BranchShard(
                branching.trunk,
                smoothing,
                shard_contexts,
                summed(map(_unpack_entries, messages)),
            )
            contexts, counts, stems = branch_shard.pruned(min_divergence)
            row = {
                "entries": [counts.packed()],
                "contexts": [Entries(*contexts).packed()],
            }
            yield pa.record_batch(
                _default_lane_columns(shard)
                | row
                | {"stems": to_list_array(stems, [0, len(stems)])}
            )

    return _partition_by_lane(parts, len(wave)).mapInArrow(
        prune_shards, f"{COUNTS_SCHEMA}, contexts binary, stems array<bigint>"
    )


def _fit_branches(
    corpus: DataFrame,
    counts: DataFrame,
    routing: Routing,
    branching: Branching,
    smoothing: Smoothing,
    config: SuffixTreeConfig,
) -> DataFrame:
    """Grow and prune all branch shards, one wave at a time."""
    target_waves = math.ceil(math.cbrt(smoothing.totals[ROOT] / WAVE_SYMBOLS))
    num_waves = max(1, min(target_waves, MOST_FITTING_WAVES, branching.shards))
    tables = []
    for wave_index in range(num_waves):
        wave = range(
            wave_index * branching.shards // num_waves,
            (wave_index + 1) * branching.shards // num_waves,
        )
        with scratch(corpus.sparkSession, "branches") as stage:
            unpruned = stage(_grow_branches(corpus, branching, wave, config.min_count))
            parts = unpruned.drop("wanted").unionByName(
                _fetch_trunk_counts(unpruned, counts, routing), allowMissingColumns=True
            )
            pruned = _prune_branches(
                parts, branching, wave, smoothing, config.min_divergence
            )
            tables.append(stage_as_table(pruned, "suffix-branches"))
    return reduce(DataFrame.union, tables)


def _select_retained_contexts(
    counts: DataFrame,
    branches: DataFrame,
    contexts: Contexts,
    smoothing: Smoothing,
    config: SuffixTreeConfig,
) -> np.ndarray:
    """Return a mask of trunk contexts that pass the divergence test or are a suffix of a trunk or branch context that does.

    The Kullback-Leibler divergence of a context from its parent uses a leave-one-out estimate.
    Otherwise, a context with mostly singleton successors would always appear to diverge.
    """
    is_candidate = (smoothing.totals >= config.min_count) & (contexts.depths > 0)

    def compute_log_likelihoods(entries: Entries) -> list[np.ndarray]:
        shard = Shard(entries)
        states = np.where(is_candidate[entries.states], entries.states, ROOT)
        probs = shard.probabilities(
            entries.symbols, states, smoothing.parents[states], smoothing, left_out=1
        )
        return [
            entries.numbers * np.log(probs.own),
            entries.numbers * np.log(probs.shorter),
        ]

    context_loglik, parent_loglik = _sum_by_node(
        counts, len(is_candidate), compute_log_likelihoods, "double"
    )
    retained = is_candidate & (
        context_loglik - parent_loglik >= config.min_divergence * smoothing.totals
    )
    retained[
        branches.selectExpr("explode(stems) AS stem")
        .distinct()
        .toArrow()["stem"]
        .to_numpy()
    ] = True
    for _ in range(config.max_depth):
        retained[contexts.parents[retained]] = True
    return retained


def _plan_sharding(
    corpus: DataFrame, config: SuffixTreeConfig
) -> tuple[Routing, Branching]:
    """Select the trunk contexts and plan the sharding of the trunk counts and the branches."""
    frequent, sizes = find_frequent_contexts(
        corpus, config.max_depth, COMMON_SHARE, config.min_count
    )
    words = frequent.keys[frequent.depths == 1][
        np.argsort(-sizes[frequent.depths == 1])
    ]
    in_trunk = (
        sizes * BRANCH_SHARDS * BRANCHES_PER_SHARD >= config.symbols_per_shard
    ) | (frequent.depths == 0)
    trunk = frequent.only(in_trunk)
    num_shards = math.ceil(sizes[ROOT] / config.symbols_per_shard)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    branching = Branching.even(
        trunk,
        sizes[in_trunk],
        config.max_depth,
        max(parallelism, BRANCH_SHARDS * num_shards),
        words,
    )
    return (
        _build_routing(trunk, sizes[in_trunk], max(parallelism, num_shards)),
        branching,
    )


def fit_suffix_tree(
    documents: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Fit a suffix tree to the full text of every row, including duplicates. A null text yields only the end symbol.

    Words are split on ASCII whitespace, and A-Z is lowercased. Empty input produces a root-only tree.
    """
    corpus = texts(documents)
    with shuffles_released(documents.sparkSession):
        routing, branching = _plan_sharding(corpus, config)
        trunk = branching.trunk
        num_nodes = len(branching.trunk.keys)
        counts = stage_as_table(
            _count_successors(corpus, trunk, routing), "suffix-tree"
        )
        totals, distinct = _sum_by_node(
            counts,
            num_nodes,
            lambda entries: [entries.numbers, np.sign(entries.numbers)],
            "bigint",
        )
        smoothing = Smoothing(trunk.parents, totals, distinct, config.discount)
        branches = _fit_branches(corpus, counts, routing, branching, smoothing, config)
    retained = _select_retained_contexts(counts, branches, trunk, smoothing, config)
    states = np.arange(num_nodes)
    for _ in range(config.max_depth):
        states = np.where(retained[states], states, trunk.parents[states])
    return SuffixTree(
        branching, states, smoothing, routing, counts, branches.drop("stems")
    )


def _build_lookup_requests(keyed_texts: DataFrame, tree: SuffixTree) -> DataFrame:
    """Build one request per batch and shard with the symbols to look up, their contexts, and their texts' `keys`.

    In trunk requests, each symbol carries its text's index into `keys`. Every text has an end symbol, which maps to
    shard 0, so that shard's request lists all texts in the batch and also carries their ids. Branch shards are
    numbered after the trunk lanes. Their symbols are grouped by text, with run lengths given by `sizes`.
    """
    branching = tree.branching
    states = tree.states.astype(np.int32)
    routing = tree.routing
    num_trunk_lanes = tree.routing.width

    def build_metadata(batch: pa.RecordBatch, sizes: np.ndarray, shard: int) -> dict:
        present_rows = np.flatnonzero(sizes)
        list_columns = {
            "keys": batch["key"].take(present_rows),
            "doc_ids": batch["doc_id"] if shard == 0 else batch["doc_id"][:0],
            "sizes": (
                sizes.take(present_rows) if shard >= num_trunk_lanes else sizes[:0]
            ),
        }
        origin = {"origin": [TaskContext.get().partitionId()]}
        return origin | {
            name: to_list_array(values, [0, len(values)])
            for name, values in list_columns.items()
        }

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            symbols = extract_symbols(batch["text"])
            trunk_nodes = find_longest_suffixes(symbols, branching.trunk)
            row_indices = offsets_to_row_indices(symbols.offsets).astype(np.int32)
            for shard, entries in by_shard(
                symbols, states.take(trunk_nodes), routing.shards
            ):
                sizes = np.bincount(
                    rows := row_indices.take(entries.numbers), minlength=len(batch)
                )
                payload = entries._replace(
                    numbers=(np.cumsum(sizes > 0) - 1).take(rows)
                ).packed()
                yield pa.record_batch(
                    routing.address(shard)
                    | {"entries": [payload]}
                    | build_metadata(batch, sizes, shard)
                )
            for shard_index, events, sizes in branching.by_shard(
                symbols, trunk_nodes, range(branching.shards)
            ):
                shard = num_trunk_lanes + shard_index
                yield pa.record_batch(
                    _default_lane_columns(shard)
                    | {"entries": [events]}
                    | build_metadata(batch, sizes, shard)
                )

    list_schema = "keys array<bigint>, doc_ids array<bigint>, sizes array<bigint>"
    return keyed_texts.mapInArrow(
        build_requests, f"{COUNTS_SCHEMA}, origin bigint, {list_schema}"
    )


def _resolve_lookups(requests: DataFrame, tree: SuffixTree) -> DataFrame:
    """Compute the partial sums that each request's symbols contribute to each of its texts."""
    branching = tree.branching
    smoothing = tree.smoothing
    num_trunk_lanes = tree.routing.width

    def build_response(request: pa.RecordBatch, sums: np.ndarray) -> pa.RecordBatch:
        return request.select(["origin", "keys", "doc_ids"]).append_column(
            "sums", to_list_array(sums, [0, len(sums)])
        )

    def handle_trunk_requests(
        messages: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = Shard(Entries(np.empty(0, np.uint64), *np.empty((2, 0), np.int64)))
        for message in messages:
            if message["origin"].null_count:
                shard = Shard(_unpack_entries(message))
                continue
            symbols, states, key_indices = _unpack_entries(message)
            starts = find_run_starts(symbols, states)
            probs = shard.probabilities(
                symbols.take(starts),
                states.take(starts),
                np.zeros_like(starts),
                smoothing,
            )
            run_indices = offsets_to_row_indices(np.append(starts, len(key_indices)))
            terms = (
                term.take(run_indices)
                for term in (probs.known, np.log10(probs.shorter), np.log10(probs.own))
            )
            yield build_response(
                message,
                np.concatenate(
                    [np.bincount(key_indices, term) for term in (None, *terms)]
                ),
            )

    def handle_branch_requests(
        messages: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (table := next(messages))["origin"].null_count:
            return
        branch_shard = BranchShard(
            branching.trunk, smoothing, _contexts(table), _unpack_entries(table)
        )
        for message_batch in _batch_messages(messages, branching):
            gains = branch_shard.gains(
                np.hstack([events for _, events in message_batch])
            )
            offset = 0
            for message, _ in message_batch:
                sizes, _ = flatten_lists(message["sizes"])
                key_indices = np.arange(len(sizes)).repeat(sizes)
                sums = np.zeros((len(SUM_COLUMNS), len(sizes)))
                sums[SUM_COLUMNS.index("score")] = np.bincount(
                    key_indices, gains[offset : offset + len(key_indices)]
                )
                offset += len(key_indices)
                yield build_response(message, sums.ravel())

    def handle_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), messages in _group_messages(batches, "shard"):
            yield from (
                handle_trunk_requests
                if shard < num_trunk_lanes
                else handle_branch_requests
            )(messages)

    branch_tables = tree.branches.select(
        *to_columns(
            shard=f"shard + {num_trunk_lanes}", lane=f"lane + {num_trunk_lanes}"
        ),
        "entries",
        "contexts",
    )
    tables = branch_tables.unionByName(
        _replicate_to_lanes(tree.counts, tree.routing), allowMissingColumns=True
    )
    colocated = _colocate_with_tables(
        requests, tables, num_trunk_lanes + branching.shards
    )
    return colocated.mapInArrow(
        handle_requests,
        "origin bigint, keys array<bigint>, doc_ids array<bigint>, sums array<double>",
    )


def _sum_lookup_results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum responses per text for each input partition. Duplicate rows share a key and split its sums evenly."""

    def sum_by_key(parts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(parts)
            .group_by("key", False)
            .aggregate([(name, "sum") for name in SUM_COLUMNS])
        )
        return sums.rename_columns(["key", *SUM_COLUMNS])

    for _, responses in _group_messages(batches, "origin"):
        parts, num_pending, id_mappings = [], 0, []
        for response in responses:
            keys = response["keys"].flatten()
            doc_ids = response["doc_ids"].flatten()
            parts.append(
                pa.table(
                    [
                        keys,
                        *flatten_lists(response["sums"])[0].reshape(
                            len(SUM_COLUMNS), -1
                        ),
                    ],
                    ["key", *SUM_COLUMNS],
                )
            )
            if len(doc_ids):
                # Copy the arrays so the mapping does not keep the whole response batch in memory.
                id_mappings.append(
                    pa.table(
                        {
                            "key": pa.concat_arrays([keys]),
                            "doc_id": pa.concat_arrays([doc_ids]),
                        }
                    )
                )
            num_pending += len(keys)
            if num_pending > SUMS_PER_BATCH:
                parts, num_pending = [sum_by_key(parts)], 0
        id_mapping, sums = pa.concat_tables(id_mappings).combine_chunks(), sum_by_key(
            parts
        )
        key_indices = pc.index_in(id_mapping["key"], sums["key"]).to_numpy()
        row_sums = {
            name: (sums[name].to_numpy() / np.bincount(key_indices))[key_indices]
            for name in SUM_COLUMNS
        }
        yield from pa.table({"doc_id": id_mapping["doc_id"]} | row_sums).to_batches()


def _compute_scores(keyed_texts: DataFrame, tree: SuffixTree) -> DataFrame:
    responses = (
        _resolve_lookups(_build_lookup_requests(keyed_texts, tree), tree)
        .repartition("origin")
        .sortWithinPartitions("origin")
    )
    return responses.mapInArrow(
        _sum_lookup_results,
        "doc_id bigint, " + ", ".join(f"{name} double" for name in SUM_COLUMNS),
    )


def _compute_scores_in_waves(keyed_texts: DataFrame, tree: SuffixTree) -> DataFrame:
    total_bytes = keyed_texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    if (
        num_waves := min(
            math.ceil(math.sqrt(total_bytes / WAVE_BYTES)), MOST_SCORING_WAVES
        )
    ) <= 1:
        return _compute_scores(keyed_texts, tree)
    parts = (
        keyed_texts.filter(f"pmod(key, {num_waves}) = {wave_index}")
        for wave_index in range(num_waves)
    )
    return reduce(
        DataFrame.union,
        [
            stage_as_table(_compute_scores(part, tree), "suffix-scores")
            for part in parts
        ],
    )


def score_texts(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return the log10 probability of the full text of each row of `documents`, including duplicates.

    `score` uses each symbol's longest retained context; `base_score` uses only the root. `n_tokens` counts words plus
    the end symbol, `n_known` counts those seen in training, and `train_tokens` is the number of training symbols. A null
    or empty text yields only the end symbol. Null ids are passed through, and other columns are ignored. A tree
    fitted on an empty corpus treats every symbol as unseen, so all of its scores are 0.
    """
    with shuffles_released(documents.sparkSession):
        sums = _compute_scores_in_waves(
            texts(documents, key="xxhash64(doc_id IS NULL, doc_id, text)"), tree
        )
    train_tokens_expr = f"bigint({tree.smoothing.totals[ROOT]})"
    count_columns = to_columns(
        n_tokens="bigint(n_tokens)",
        n_known="bigint(n_known)",
        train_tokens=train_tokens_expr,
    )
    return sums.select("doc_id", *count_columns, "base_score", "score")
