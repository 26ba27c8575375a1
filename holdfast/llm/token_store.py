"""Binary storage for token ids, with each document compressed independently using a shared zstandard dictionary.

The dictionary makes even short documents compressible, and the index provides random access to each document.

    dictionary.zstd   the dictionary; empty if the corpus is too small to train one
    shards/*.tok      a header (magic, bytes per id, SHA-256 of the dictionary), then one frame per document
    index/            Parquet: doc_id, start (global token offset), n_tokens, shard, offset, length

A frame holds ids as little-endian uint16, or uint32 if the vocabulary requires it. Every task attempt
writes to a unique file name, and the index alone determines which shards belong to the store. A lost
executor can therefore leave an orphaned file behind, but cannot corrupt the store.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import to_columns
from holdfast.llm.batches import (
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    find_run_starts,
    split_by_size,
)
from holdfast.llm.corpus import texts
from holdfast.llm.tokenising import TOKEN_IDS, IdColumns, BroadcastTokenizer, tokenise
from holdfast.sources.files import glob_entries, qualify_path, read_bytes, write_bytes
from holdfast.sources.storage import scratch

MAGIC = b"HFTOKEN1"
HEADER_FORMAT = "<8sB32s"
INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard string, offset bigint, length bigint"
SHORT_TEXT_BYTES = 4096
TOKENS_PER_BATCH = 1 << 20


def train_dictionary(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    byte_width: int,
    size_bytes: int,
    sample_documents: int,
) -> bytes:
    """Train a dictionary on the serialised token ids of up to `sample_documents` short documents, sampled by hash."""
    sample_fraction = sample_documents / max(documents.count(), 1)
    sample_predicate = (
        f"pmod(xxhash64(doc_id, text), {1 << 40}) < {sample_fraction * (1 << 40):.0f}"
    )
    short_texts = texts(documents).filter(
        f"{sample_predicate} AND octet_length(text) <= {SHORT_TEXT_BYTES}"
    )
    sample = short_texts.orderBy(F.hash("doc_id", "text"), "text").limit(
        sample_documents
    )
    ids, offsets = flatten_lists(tokenise(sample, tokenizer).toArrow()["token_ids"])
    serialised = [
        ids[start:stop].astype(f"<u{byte_width}").tobytes()
        for start, stop in pairwise(offsets)
    ]
    try:
        return zstandard.train_dictionary(size_bytes, serialised).as_bytes()
    except zstandard.ZstdError:
        # Training fails if the sample is too small.
        return b""


def _pack_header(byte_width: int, dictionary: bytes) -> bytes:
    return struct.pack(
        HEADER_FORMAT, MAGIC, byte_width, hashlib.sha256(dictionary).digest()
    )


def _resolve_shard_dir(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{uri.replace('s3a://', 's3://', 1)}/shards")


def _compress_documents(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    byte_width: int,
    dictionary: bytes,
    level: int,
) -> DataFrame:
    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True, write_dict_id=False
        )
        for batch in tokenizer.encoded(batches):
            ids, offsets = flatten_lists(batch["token_ids"])
            ids = ids.astype(f"<u{byte_width}")
            frames = [
                compressor.compress(ids[start:stop].tobytes())
                for start, stop in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "frame": frames,
                }
            )

    return texts(documents).mapInArrow(
        compress_partition, "doc_id bigint, n_tokens bigint, frame binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, header: bytes
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames to one shard file and yield its index entries, with `start` relative to the shard."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, shard_dir = _resolve_shard_dir(uri)
    file_system.create_dir(shard_dir)
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.tok"
    with file_system.open_output_stream(
        f"{shard_dir}/{file_name}", compression=None
    ) as file:
        byte_offset, token_offset = file.write(header), 0
        for batch in chain([first_batch], batches):
            frames = batch["frame"].to_pylist()
            file.write(b"".join(frames))
            offsets = byte_offset + sizes_to_offsets([*map(len, frames)])
            starts = token_offset + sizes_to_offsets(batch["n_tokens"].to_numpy())
            byte_offset, token_offset = offsets[-1], starts[-1]
            token_columns = {
                "doc_id": batch["doc_id"],
                "start": starts[:-1],
                "n_tokens": batch["n_tokens"],
            }
            location_columns = {
                "shard": [file_name] * len(batch),
                "offset": offsets[:-1],
                "length": np.diff(offsets),
            }
            yield pa.record_batch(token_columns | location_columns)


def write_token_store(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    path: str,
    *,
    level: int = 3,
    dictionary_bytes: int = 110 << 10,
    sample_documents: int = 4000,
) -> None:
    """Write every row of `documents`, including duplicates, to a new token store in ascending `doc_id` order.

    Null ids sort last, and ties are broken by content hash. A null or empty text is stored as just the
    end token. Empty input produces an empty store. `path` must be on a file system that both Spark and
    pyarrow can access from every executor. Only compressed frames are shuffled, into one shard per partition.
    """
    spark = documents.sparkSession
    if glob_entries(spark, f"{path}/index/_SUCCESS"):
        raise FileExistsError(f"{path} already holds a token store")
    byte_width = 2 if tokenizer.largest_id < 1 << 16 else 4
    dictionary = train_dictionary(
        documents, tokenizer, byte_width, dictionary_bytes, sample_documents
    )
    write_bytes(spark, f"{path}/dictionary.zstd", dictionary)
    uri = qualify_path(spark, path)
    header = _pack_header(byte_width, dictionary)
    with scratch(spark, "token-frames") as stage:
        # The row id lets range partitioning spread duplicate rows across shards.
        tiebreakers = to_columns(
            content="xxhash64(frame)", row="monotonically_increasing_id()"
        )
        frames = stage(
            _compress_documents(
                documents, tokenizer, byte_width, dictionary, level
            ).select("*", *tiebreakers)
        )
        sort_keys = F.asc_nulls_last("doc_id"), "content", "row"
        sorted_frames = frames.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        entries = stage(
            sorted_frames.mapInArrow(
                lambda batches: _write_shard(iter(batches), uri, header), INDEX_SCHEMA
            )
        )
        shard_totals = entries.groupBy("shard").agg(*to_columns(size="sum(n_tokens)"))
        shard_offsets = shard_totals.selectExpr(
            "shard", "sum(size) OVER (ORDER BY shard) - size AS shift"
        )
        # Small enough to broadcast: there is only one offset per partition.
        index = entries.join(F.broadcast(shard_offsets), "shard").withColumn(
            "start", F.expr("start + shift")
        )
        index.select(entries.columns).write.parquet(f"{path}/index", mode="append")


def _read_frames(
    file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Yield the frames at the given ascending offsets, coalescing contiguous frames into a single read."""
    skipped_bytes = offsets - sizes_to_offsets(lengths)[:-1]
    for run_start, run_stop in pairwise(
        [*find_run_starts(skipped_bytes), len(offsets)]
    ):
        bounds = sizes_to_offsets(lengths[run_start:run_stop])
        buffer = file.read_at(int(bounds[-1]), int(offsets[run_start]))
        yield from (buffer[start:end] for start, end in pairwise(bounds))


def _read_shard(
    entries: pa.RecordBatch, uri: str, dictionary: bytes, columns: IdColumns
) -> Iterator[pa.RecordBatch]:
    file_system, shard_dir = _resolve_shard_dir(uri)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    with file_system.open_input_file(f"{shard_dir}/{entries['shard'][0]}") as file:
        header = file.read(struct.calcsize(HEADER_FORMAT))
        byte_width = struct.unpack(HEADER_FORMAT, header)[1]
        if header != _pack_header(byte_width, dictionary):
            raise ValueError(
                f"shard {entries['shard'][0]} was not written with this dictionary"
            )
        for start, stop in split_by_size(
            entries["n_tokens"].to_numpy(), TOKENS_PER_BATCH
        ):
            batch = entries.slice(start, stop - start)
            frames = _read_frames(
                file, batch["offset"].to_numpy(), batch["length"].to_numpy()
            )
            ids = [
                np.frombuffer(decompressor.decompress(frame), f"<u{byte_width}")
                for frame in frames
            ]
            id_lists = to_list_array(
                np.concatenate(ids).astype(np.int32), sizes_to_offsets([*map(len, ids)])
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "start": batch["start"]}
                | columns.of(id_lists)
            )


def read_token_store(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    columns: IdColumns = TOKEN_IDS,
) -> DataFrame:
    """Read `doc_id`, `start` and the token ids of stored documents, optionally filtered by a predicate on the index.

    Only matching frames are read. A corrupt frame, or a dictionary that does not match the shard, raises an error.
    """
    uri = qualify_path(spark, path)
    dictionary = read_bytes(spark, f"{path}/dictionary.zstd")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                [
                    *find_run_starts(batch["shard"].to_numpy(zero_copy_only=False)),
                    len(batch),
                ]
            ):
                yield from _read_shard(
                    batch.slice(start, stop - start), uri, dictionary, columns
                )

    # Set the partition count explicitly: the index is tiny compared to the frames, so Spark must not size tasks by it.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index").filter(where)
    sorted_entries = entries.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return sorted_entries.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, {columns.schema}"
    )
