"""Split batches of text into words and compute their 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from holdfast.llm.batches import sizes_to_offsets, flatten_bytes, split_by_size

# Maximum word size for vectorised hashing. Longer words are rare and are hashed individually.
_SHORT_BYTES = 32
# Chunk size small enough for the words to stay in the CPU cache while they are hashed.
_CACHED_BYTES = 96 << 10


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def extend_hash(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Extend the hash of a word sequence by one word."""
    # SplitMix64 finaliser.
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> np.uint64(31))) + word


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and each text's offsets."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten().dictionary_encode(), sizes_to_offsets(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `split_words`, but return hashes instead of words. Each distinct word is hashed once."""
    words, offsets = split_words(texts)
    return hash_strings(words.dictionary)[words.indices.to_numpy()], offsets


def _compute_fingerprints(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and the word count per text. Each text must end with a space."""
    boundaries = np.diff((content != 32) & (content - 9 > 4), prepend=False).nonzero()[
        0
    ]
    starts = boundaries[::2].copy()
    padded = content.tobytes() + bytes(8)
    sizes = boundaries[1::2] - starts
    uint64_view = np.ndarray(len(content), "<u8", padded, strides=(1,))

    def mix_block(
        state: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return extend_hash(
            state,
            uint64_view[positions]
            << (64 - 8 * np.minimum(remaining, 8)).view(np.uint64),
        )

    hashes, pending = mix_block(sizes.view(np.uint64), starts, sizes), np.flatnonzero(
        sizes > 8
    )
    for consumed in range(8, _SHORT_BYTES, 8):
        remaining = sizes.take(pending) - consumed
        hashes[pending] = mix_block(
            hashes.take(pending), starts.take(pending) + consumed, remaining
        )
        pending = pending.compress(remaining > 8)
    long_words = (
        padded[start : start + size]
        for start, size in zip(starts[pending].tolist(), sizes[pending].tolist())
    )
    hashes[pending] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(pending)
    )
    return extend_hash(hashes, np.uint64(0)), np.diff(np.searchsorted(starts, offsets))


def fingerprint_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `hash_words`, but use a different hash that reads eight bytes at a time without materialising strings."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    content, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    )
    chunks = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for start, stop in split_by_size(np.diff(offsets), _CACHED_BYTES):
        chunks.append(
            _compute_fingerprints(
                content[offsets[start] : offsets[stop]],
                offsets[start : stop + 1] - offsets[start],
            )
        )
    hashes, counts = map(np.concatenate, zip(*chunks))
    return hashes, sizes_to_offsets(counts)
