"""Next-byte counts per context, in a table that grows with the corpus, and the log odds derived from them.

Contexts are stored in full, so counts never collide, and an unseen context has even odds. The most frequent contexts
are intended for broadcast. The rest stay distributed, and each block of texts receives only the odds it requests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, collect_list, sort_array, struct

from marginlens.llm.arrays import (
    to_byte_planes,
    cache_sized_slices,
    lengths_to_offsets,
    is_run_start,
    run_bounds,
    scramble,
    split_batches,
)
from marginlens.operators.staging import mark_blob_column, stage

PAIR_DTYPE = np.dtype([("context", "<u8"), ("byte", "u1")])
COUNT_DTYPE = np.dtype([*PAIR_DTYPE.descr, ("count", "<i8")])
ODDS_DTYPE = np.dtype("<u8")
SHARDED_COUNTS_SCHEMA = "shard int, counts binary"
# Size in bytes of the record count header that starts each packed value.
SIZE_BYTES = 4
# A task flushes its buffered counts once it holds this many records.
HELD_COUNTS = 2**21
# Approximate number of records per sort, since sorting needs several times the memory of its input.
SORTED_AT_ONCE = 2**16
CACHE_CHUNK_ROWS = 2**13

PRIOR_COUNT = 0.4
# Quantization step for log odds, which are stored in one byte each.
ODDS_UNIT = 1 / 12
# A binary tree with 15 internal nodes covers the 16 values of a nibble. PATHS lists the four nodes leading to each pair
# of sibling leaves. SIGNS is -1 for each one bit of a value and 1 for each zero bit.
PATHS = np.array(
    [
        [2**depth - 1 + (value >> 4 - depth) for depth in range(4)]
        for value in range(0, 16, 2)
    ]
)
SIGNS = np.array(
    [
        [-1 if value >> 3 - depth & 1 else 1 for depth in range(4)]
        for value in range(16)
    ],
    np.int8,
)


class Predictors(NamedTuple):
    """Lookup table from sorted context hashes (``keys``) to the log odds of a zero bit along their trees' ``paths``.

    ``first`` indexes a context's high-nibble tree, followed by one low-nibble tree per high nibble in the ``seen`` bitmask.
    ``starts`` maps each hash prefix to its offset in ``keys``. A final sentinel entry represents all missing contexts
    and points to tree 0, which has even odds.
    """

    keys: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    seen: np.ndarray
    paths: np.ndarray

    def look_up(
        self, contexts: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the results of :meth:`odds` and :meth:`missing` in a single pass."""
        odds = np.empty((len(contexts), 2), np.uint32)
        is_missing = np.empty(len(contexts), bool)
        for chunk in cache_sized_slices(len(contexts)):
            indices = self._find(contexts[chunk])
            high = next_bytes[chunk] >> 4
            low = next_bytes[chunk] & 15
            trees = self.first.take(indices)
            seen = self.seen.take(indices)
            odds[chunk, 0] = _gather_path_odds(self.paths, trees, high)
            odds[chunk, 1] = _gather_path_odds(
                self.paths,
                (trees + _second_tree_offset(seen, high)) * (seen >> high & 1),
                low,
            )
            is_missing[chunk] = trees == 0
        return odds.view(ODDS_DTYPE).ravel(), np.flatnonzero(is_missing)

    def odds(self, contexts: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the log odds of the eight observed bits of each byte, packed into one integer per byte."""
        return self.look_up(contexts, next_bytes)[0]

    def missing(self, contexts: np.ndarray) -> np.ndarray:
        """Return the indices of the ``contexts`` that are not in the table."""
        is_missing = np.empty(len(contexts), bool)
        for chunk in cache_sized_slices(len(contexts)):
            is_missing[chunk] = self._find(contexts[chunk]) == len(self.keys) - 1
        return np.flatnonzero(is_missing)

    def _find(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's index in the table. Few keys share a prefix, so most lookups take one probe."""
        hashes = scramble(contexts)
        indices = self.starts.take(_leading_bits(hashes, len(self.starts))).astype(
            np.int64
        )
        probed_keys = self.keys.take(indices)
        pending = np.flatnonzero(probed_keys < hashes)
        while len(pending):
            indices[pending] += 1
            probed_keys[pending] = self.keys.take(indices.take(pending))
            pending = pending.compress(probed_keys.take(pending) < hashes.take(pending))
        indices[np.flatnonzero(probed_keys != hashes)] = len(self.keys) - 1
        return indices


class BlockPredictors(NamedTuple):
    """Predictors for one block of texts: the ``frequent`` table plus the ``answers`` to the block's lookup requests."""

    frequent: Predictors
    answers: pa.Array
    shards: int

    def odds(self, contexts: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Like :meth:`Predictors.odds`, but requires the same pairs passed to :func:`build_lookup_requests`, in any order."""
        odds, missing = self.frequent.look_up(contexts, next_bytes)
        remaining = _unpack_records(self.answers, ODDS_DTYPE)
        for indices, is_first in _by_shard_range(
            contexts, next_bytes, missing, self.shards
        ):
            request_order = np.argsort(
                _assign_shards(contexts[indices.compress(is_first)], self.shards),
                kind="stable",
            )
            responses = np.empty(len(request_order), ODDS_DTYPE)
            responses[request_order], remaining = np.split(remaining, [len(responses)])
            odds[indices] = responses[np.cumsum(is_first) - 1]
        if len(remaining):
            raise ValueError("The answers are for other pairs than these.")
        return odds


def summed(
    contexts: np.ndarray,
    following: np.ndarray,
    counts: np.ndarray,
    in_runs: bool = False,
) -> np.ndarray:
    """Sum counts by (context, byte) into sorted :data:`COUNT_DTYPE` records. ``in_runs`` is faster for presorted runs."""
    order, is_first = _in_order(contexts, following, in_runs)
    starts = np.flatnonzero(is_first)
    sums = np.empty(len(starts), COUNT_DTYPE)
    distinct = order[starts]
    sums["context"], sums["byte"] = contexts[distinct], following[distinct]
    sums["count"] = np.add.reduceat(counts[order], starts)
    return sums


def merge_counts_by_range(*partials: np.ndarray) -> np.ndarray:
    """Merge partial counts from :func:`summed`, one context range at a time."""
    boundaries = np.sort(
        np.concatenate(
            [partial["context"][SORTED_AT_ONCE::SORTED_AT_ONCE] for partial in partials]
        )
    )
    sums = np.empty(sum(map(len, partials)), COUNT_DTYPE)
    size = 0
    for chunks in zip(
        *(
            np.split(partial, np.searchsorted(partial["context"], boundaries))
            for partial in partials
        )
    ):
        merged = _merge_counts(*chunks)
        sums[size : size + len(merged)] = merged
        size += len(merged)
    return sums[:size]


def shard_counts(
    partials: Iterable[np.ndarray], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's counts and shard them by context into :data:`SHARDED_COUNTS_SCHEMA` rows."""
    buffer = np.empty(0, COUNT_DTYPE)
    for partial in partials:
        buffer = merge_counts_by_range(buffer, partial) if len(buffer) else partial
        del partial
        if len(buffer) >= HELD_COUNTS:
            yield _pack_by_shard(buffer, "counts", num_shards)
            buffer = np.empty(0, COUNT_DTYPE)
    yield _pack_by_shard(buffer, "counts", num_shards)


def aggregate_counts(
    sharded_counts: DataFrame, frequent_per_shard: int
) -> tuple[Predictors, DataFrame]:
    """Return predictors for the top contexts (up to ``frequent_per_shard`` records per shard) and the remaining counts."""

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.empty(0, COUNT_DTYPE)
        for batch in batches:
            shard = batch["shard"][:1]
            counts = _merge_counts(
                counts, _unpack_records(batch["counts"], COUNT_DTYPE)
            )
        context_ids = np.cumsum(is_run_start(counts["context"])) - 1
        ranked = np.argsort(-np.bincount(context_ids, counts["count"]), kind="stable")
        is_frequent = np.isin(
            context_ids,
            ranked[np.cumsum(np.bincount(context_ids)[ranked]) <= frequent_per_shard],
        )
        yield pa.record_batch(
            {
                "shard": shard,
                "frequent": _pack_records([counts[is_frequent]]),
                "rare": _pack_records([counts[~is_frequent]]),
            }
        )

    table = sharded_counts.groupBy("shard").applyInArrow(
        aggregate_shard, "shard int, frequent binary, rare binary"
    )
    table = stage(mark_blob_column(table, "rare"))
    return build_predictors(
        table.select("frequent").toArrow()["frequent"].combine_chunks()
    ), table.drop("frequent")


def build_lookup_requests(
    contexts: np.ndarray, next_bytes: np.ndarray, frequent: Predictors, num_shards: int
) -> pa.RecordBatch:
    """Return each ``shard``'s sorted, distinct (context, byte) ``pairs`` whose context is not in ``frequent``."""
    missing = _by_shard_range(
        contexts, next_bytes, frequent.missing(contexts), num_shards
    )
    distinct = np.concatenate(
        [indices.compress(is_first) for indices, is_first in missing]
    )
    pairs = np.empty(len(distinct), PAIR_DTYPE)
    pairs["context"], pairs["byte"] = contexts[distinct], next_bytes[distinct]
    return _pack_by_shard(pairs, "pairs", num_shards)


def resolve_lookup_requests(requests: DataFrame, rare: DataFrame) -> DataFrame:
    """Resolve requests from :func:`build_lookup_requests`, returning each ``block``'s ``answers`` in shard order."""
    rows = rare.unionByName(requests, allowMissingColumns=True)
    counts_first = rows.repartition("shard").sortWithinPartitions(
        "shard", asc_nulls_first("block")
    )
    responses = counts_first.mapInArrow(
        _resolve_request_batches, "block long, shard int, odds binary"
    )
    odds_by_shard = sort_array(collect_list(struct("shard", "odds")))["odds"]
    return responses.groupBy("block").agg(odds_by_shard.alias("answers"))


def build_predictors(packed: pa.Array) -> Predictors:
    """Build predictors with log odds for every internal tree node. ``packed`` must hold all counts for its contexts."""
    counts = _merge_counts(_unpack_records(packed, COUNT_DTYPE))
    is_first = is_run_start(counts["context"])
    starts = np.flatnonzero(is_first)
    context_ids = np.cumsum(is_first) - 1
    seen = np.bitwise_or.reduceat(np.uint16(1) << (counts["byte"] >> 4), starts)
    tree_offsets = lengths_to_offsets(np.bitwise_count(seen) + 1) + 1
    bounds = np.append(starts, len(counts))
    paths = np.zeros((tree_offsets[-1], PATHS.size), np.int8)
    for start in range(0, len(starts), CACHE_CHUNK_ROWS):
        end = min(start + CACHE_CHUNK_ROWS, len(starts))
        chunk = counts[bounds[start] : bounds[end]]
        chunk_context_ids = context_ids[bounds[start] : bounds[end]]
        high, low = chunk["byte"] >> 4, chunk["byte"] & 15
        trees = tree_offsets[chunk_context_ids] - tree_offsets[start]
        num_trees = tree_offsets[end] - tree_offsets[start]
        bins = np.concatenate(
            [
                high * num_trees + trees,
                low * num_trees
                + trees
                + _second_tree_offset(seen[chunk_context_ids], high),
            ]
        )
        leaf_counts = np.bincount(bins, np.tile(chunk["count"], 2), 16 * num_trees)
        paths[tree_offsets[start] : tree_offsets[end]] = _log_odds(
            leaf_counts.reshape(16, num_trees)
        )[PATHS.ravel()].T
    return _index_predictors(
        counts["context"][starts], tree_offsets, seen, paths.view(np.uint32).ravel()
    )


def _index_predictors(
    contexts: np.ndarray, tree_offsets: np.ndarray, seen: np.ndarray, paths: np.ndarray
) -> Predictors:
    keys = scramble(contexts)
    num_buckets = 2 ** (len(contexts).bit_length() + 1)
    order = np.argsort(keys)
    starts = lengths_to_offsets(
        np.bincount(_leading_bits(keys, num_buckets), minlength=num_buckets)
    )[:-1].astype(np.int32)
    keys = np.append(keys[order], np.uint64(2**64 - 1))
    return Predictors(
        keys,
        starts,
        np.pad(tree_offsets[order], (0, 1)),
        np.pad(seen[order], (0, 1)),
        paths,
    )


def _leading_bits(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each key's leading bits as a bucket index. ``num_buckets`` must be a power of two."""
    return (keys >> 65 - num_buckets.bit_length()).view(np.int64)


def _in_order(
    contexts: np.ndarray, following: np.ndarray, in_runs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by (context, byte) and a mask of each pair's first occurrence in that order."""
    order = np.argsort(contexts, stable=in_runs)
    pairs = np.cumsum(is_run_start(contexts[order])) << 8 | following[order]
    pair_order = np.argsort(pairs, kind="stable")
    return order[pair_order], is_run_start(pairs[pair_order])


def _by_shard_range(
    contexts: np.ndarray, following: np.ndarray, indices: np.ndarray, num_shards: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply :func:`_in_order` to the pairs at ``indices``, one shard range at a time."""
    shard_ids = _assign_shards(contexts[indices], num_shards)
    step = max(num_shards // (len(indices) // SORTED_AT_ONCE + 1), 1)
    for start in range(0, num_shards, step):
        range_indices = indices.compress(
            (shard_ids >= start) & (shard_ids < start + step)
        )
        order, is_first = _in_order(contexts[range_indices], following[range_indices])
        yield range_indices[order], is_first


def _second_tree_offset(seen: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the offset of the low-nibble tree for high nibble ``high``, relative to the context's first tree."""
    return np.bitwise_count(seen & (np.uint16(1) << high) - 1) + 1


def _gather_path_odds(
    paths: np.ndarray, trees: np.ndarray, nibbles: np.ndarray
) -> np.ndarray:
    odds = paths.take(trees * len(PATHS) + (nibbles >> 1)).view(np.int8)
    return (odds * SIGNS.take(nibbles, axis=0).ravel()).view(np.uint32)


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute quantized log odds for the 15 internal nodes from the 16 leaf counts, with one column per tree."""
    odds = []
    while len(counts) > 1:
        zeros, ones = counts[::2], counts[1::2]
        odds.insert(0, np.log((zeros + PRIOR_COUNT) / (ones + PRIOR_COUNT)))
        counts = zeros + ones
    return np.clip(np.round(np.vstack(odds) / ODDS_UNIT), -127, 127).astype(np.int8)


def _merge_counts(*partials: np.ndarray) -> np.ndarray:
    return summed(
        *(
            np.concatenate([partial[name] for partial in partials])
            for name in COUNT_DTYPE.names
        ),
        in_runs=True,
    )


def _pack_records(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Serialize each record array as a record count followed by its compressed :func:`to_byte_planes` output."""
    codec, values = pa.Codec("zstd"), []
    for records in arrays:
        values.append(
            len(records).to_bytes(SIZE_BYTES, "little")
            + codec.compress(to_byte_planes(records), asbytes=True)
        )
    return pa.array(values, pa.binary())


def _unpack_records(packed: pa.Array, kind: np.dtype) -> np.ndarray:
    """Deserialize values from :func:`_pack_records` into one concatenated record array."""
    codec = pa.Codec("zstd")
    bounds = _record_offsets(packed)
    records = np.empty((bounds[-1], kind.itemsize), np.uint8)
    for value, (start, end) in zip(packed.to_pylist(), pairwise(bounds)):
        planes = codec.decompress(
            value[SIZE_BYTES:], (end - start) * kind.itemsize, asbytes=True
        )
        records[start:end] = (
            np.frombuffer(planes, np.uint8).reshape(kind.itemsize, -1).T
        )
    return records.ravel().view(kind)


def _record_offsets(packed: pa.Array) -> list[int]:
    """Return the starting record offset of each packed value, followed by the total record count."""
    sizes = b"".join(pc.binary_slice(packed, 0, SIZE_BYTES).to_pylist())
    return lengths_to_offsets(np.frombuffer(sizes, f"<u{SIZE_BYTES}")).tolist()


def _assign_shards(contexts: np.ndarray, num_shards: int) -> np.ndarray:
    shard_ids = np.empty(len(contexts), np.min_scalar_type(num_shards))
    for chunk in cache_sized_slices(len(contexts)):
        shard_ids[chunk] = scramble(contexts[chunk]) % num_shards
    return shard_ids


def _pack_by_shard(records: np.ndarray, name: str, num_shards: int) -> pa.RecordBatch:
    """Hash-partition ``records`` by context and return one packed row per non-empty shard."""
    shard_ids = _assign_shards(records["context"], num_shards)
    sizes = np.bincount(shard_ids, minlength=num_shards)
    non_empty = np.flatnonzero(sizes)
    order = np.argsort(shard_ids, kind="stable")
    packed = _pack_records(
        records.take(order[start:end])
        for start, end in pairwise(lengths_to_offsets(sizes[non_empty]))
    )
    return pa.record_batch({"shard": non_empty.astype(np.int32), name: packed})


def _resolve_request_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve streamed requests, keeping one shard's predictors in memory at a time. A shard may have no counts."""
    current_shard = None
    for batch in split_batches(batches, "pairs"):
        shard_ids = batch["shard"].to_numpy()
        for start, end in run_bounds(shard_ids):
            rows = batch.slice(start, end - start)
            if current_shard != shard_ids[start]:
                counts = rows["rare"].drop_null()
                current_shard, predictors, rows = (
                    shard_ids[start],
                    build_predictors(counts),
                    rows.slice(len(counts)),
                )
            if rows.num_rows:
                pairs = _unpack_records(rows["pairs"], PAIR_DTYPE)
                odds = predictors.odds(
                    *(pairs[name].copy() for name in PAIR_DTYPE.names)
                )
                packed = _pack_records(
                    odds[first:last]
                    for first, last in pairwise(_record_offsets(rows["pairs"]))
                )
                yield pa.record_batch(
                    {"block": rows["block"], "shard": rows["shard"], "odds": packed}
                )
