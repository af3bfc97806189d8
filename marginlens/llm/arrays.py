"""Arrow and NumPy conversion helpers for tasks, operating on small slices to bound worker memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20
CACHE_CHUNK_SIZE = 2**15
# The last byte of a word key stores the word's length. KEY_MASKS[length] selects the bytes of the word itself.
KEY_BYTES = 16
KEY_MASKS = (
    np.pad(np.tri(KEY_BYTES + 1, KEY_BYTES - 1, -1, np.uint8), ((0, 0), (0, 1))) * 255
).view("<u8")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``size`` bytes of ``column`` and at least one row."""
    for batch in batches:
        for start, end in balanced_ranges(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), size
        ):
            yield batch.slice(start, end - start)
            release_memory()


def release_memory() -> None:
    """Release unused memory to the operating system, because Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's output batches, then call :func:`release_memory` once the producer has freed its buffers."""
    yield from batches
    release_memory()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate :func:`split_batches` slices until they reach ``size`` bytes, for work that favors large batches."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches(batches, column):
        pending.append(batch)
        if sum(batch.nbytes for batch in pending) >= size:
            combined, pending = pa.concat_batches(pending), []
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def coalesce_batches_bounded(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`coalesce_batches`, but for memory-intensive work: only a single slice may exceed ``size``."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches(batches, column):
        if (
            pending
            and sum(pending_batch.nbytes for pending_batch in pending) + batch.nbytes
            > size
        ):
            yield _concat_and_clear(pending)
        pending.append(batch)
    if pending:
        yield _concat_and_clear(pending)


def _concat_and_clear(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(pending)
    pending.clear()
    return combined


def balanced_ranges(weights: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges whose total weight, excluding the last item, is at most ``size``."""
    return run_bounds(lengths_to_offsets(weights)[:-1] // size)


def cache_sized_slices(size: int) -> Iterator[slice]:
    """Split ``size`` elements into contiguous slices small enough to stay in the CPU cache across operations."""
    return (
        slice(start, start + CACHE_CHUNK_SIZE)
        for start in range(0, size, CACHE_CHUNK_SIZE)
    )


def run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values)).tolist()
    return zip(starts, [*starts[1:], len(values)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
            release_memory()
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent index and its position within that parent."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``data``. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Byte-shuffle values (all first bytes, then all second bytes, etc.), so sorted or small values form long runs."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.ravel()


def from_byte_planes(planes: np.ndarray, kind: type | np.dtype) -> np.ndarray:
    """Invert :func:`to_byte_planes`, returning values of dtype ``kind``."""
    return (
        np.stack(planes.reshape(np.dtype(kind).itemsize, -1), axis=1).ravel().view(kind)
    )


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return a sliding-window view that reads a little-endian uint64 at every byte offset."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode uint64 ``values``, returning the unordered unique values and each value's index into them."""
    return factorize_chunks(
        (values[chunk] for chunk in cache_sized_slices(len(values))), len(values)
    )


def factorize_chunks(
    chunks: Iterable[np.ndarray], total_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`factorize`, but streams chunks instead of holding all values. Codes are zero-padded to ``total_length``.

    Sorting is slow, and Arrow's dictionary encoding uses about 100 bytes per distinct value. Values are instead
    inserted into a simple hash table, and only collisions are sorted. Slots and codes go to the values seen
    first, which keeps frequent values out of the sort and close together in the CPU cache.
    """
    hash_bits = max(total_length.bit_length() - 1, 1)
    hash_table = np.full(2**hash_bits, -1, np.int32)
    uniques = np.empty(2**hash_bits, np.uint64)
    codes = np.zeros(total_length, np.int32)
    overflow_indices = [np.empty(0, np.int64)]
    overflow_values = [uniques[:0]]
    num_uniques = 0
    offset = 0
    for values in chunks:
        slots = (values * 0x9E3779B97F4A7C15 >> 64 - hash_bits).view(np.int64)
        chunk_codes = hash_table.take(slots)
        miss_indices = np.flatnonzero(chunk_codes < 0)
        miss_slots = slots.take(miss_indices)
        hash_table[miss_slots] = miss_indices
        inserted_indices = miss_indices.compress(
            hash_table.take(miss_slots) == miss_indices
        )
        start = num_uniques
        num_uniques = num_uniques + len(inserted_indices)
        hash_table[slots.take(inserted_indices)], uniques[start:num_uniques] = (
            np.arange(start, num_uniques),
            values.take(inserted_indices),
        )
        chunk_codes[miss_indices] = hash_table.take(miss_slots)
        collision_indices = np.flatnonzero(uniques.take(chunk_codes) != values)
        overflow_indices.append(collision_indices + offset)
        overflow_values.append(values.take(collision_indices))
        codes[offset : offset + len(values)] = chunk_codes
        offset += len(values)
    del hash_table
    overflow_uniques, overflow_codes = np.unique(
        np.concatenate(overflow_values), return_inverse=True
    )
    codes[np.concatenate(overflow_indices)] = overflow_codes + num_uniques
    return np.concatenate([uniques[:num_uniques], overflow_uniques]), codes


def word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-uint64 key (first 15 bytes, then length capped at 16) and its hash for each non-null string."""
    data, offsets = flat_bytes(words)
    windows = np.ndarray(
        len(data) + 1, f"V{KEY_BYTES}", np.pad(data, (0, KEY_BYTES)), strides=(1,)
    )
    keys = np.empty((len(words), 2), np.uint64)
    hashes = np.empty(len(words), np.uint64)
    for chunk in cache_sized_slices(len(words)):
        starts = offsets[:-1][chunk]
        lengths = np.minimum(offsets[1:][chunk] - starts, KEY_BYTES)
        np.bitwise_and(
            windows[starts].view("<u8").reshape(-1, 2),
            KEY_MASKS.take(lengths, axis=0),
            out=keys[chunk],
        )
        keys[chunk, 1] |= lengths.view(np.uint64) << 56
        hashes[chunk] = scramble(keys[chunk, 0]) + keys[chunk, 1]
    return keys, hashes


def factorize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like :func:`factorize`, but for non-null strings. The unique values are returned as a binary array.

    Words are factorized by hash, then compared with the representative word for their code. Hash collisions
    fall back to Arrow's dictionary encoding.
    """
    words = words.cast(pa.binary())
    keys, hashes = word_keys(words)
    hashes, codes = factorize(hashes)
    representative_indices = np.empty(len(hashes), np.int32)
    is_mismatch = np.empty(keys.shape, bool)
    representative_indices[codes] = np.arange(len(words), dtype=np.int32)
    uniques = words.take(representative_indices)
    expected_keys = keys.take(representative_indices, axis=0)
    for chunk in cache_sized_slices(len(words)):
        np.not_equal(
            expected_keys.take(codes[chunk], axis=0),
            keys[chunk],
            out=is_mismatch[chunk],
        )
    long_indices = np.flatnonzero(pc.binary_length(words).to_numpy() >= KEY_BYTES)
    is_mismatch[long_indices, 0] = pc.not_equal(
        words.take(long_indices), uniques.take(codes[long_indices])
    ).to_numpy(zero_copy_only=False)
    collision_indices = np.flatnonzero(is_mismatch.view(np.uint16) != 0)
    encoded_collisions = pc.dictionary_encode(words.take(collision_indices))
    codes[collision_indices] = encoded_collisions.indices.to_numpy() + len(uniques)
    return pa.concat_arrays([uniques, encoded_collisions.dictionary]), codes


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace only, returning the flattened words and each text's word count."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    )
    words = word_lists.flatten()
    counts = word_lists.value_lengths().to_numpy()
    is_blank = pc.equal(pc.list_element(word_lists, 0), "").to_numpy(
        zero_copy_only=False
    )
    return (
        words.filter(pc.not_equal(words, "")) if is_blank.any() else words
    ), counts - is_blank


def least_connected(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label ``size`` nodes with the smallest node ID in their connected component, given ``src``-``dst`` edges."""
    labels = np.arange(size)
    while (is_unmerged := labels[src] != labels[dst]).any():
        roots = labels[src[is_unmerged]], labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
