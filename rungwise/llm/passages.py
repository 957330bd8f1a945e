"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the substring of three
fifths of that length with the smallest hash. Equal windows have equal anchors, and adjacent windows
usually do, so the corpus's suffix array can be partitioned by anchor without missing a duplicate:

1. Partition the documents into blocks and count the occurrences of each anchor per block.
2. Merge the counts. Windows whose anchor occurs once cannot be duplicates. Assign every other
   anchor to a shard by the position of its first occurrence, so that long passages stay contiguous.
3. Send the text segments with shared anchors from each block to their shards.
4. Build a suffix array per shard and compute the longest previous factors (LPF).
5. Remove the windows with an LPF of at least ``min_bytes`` from each block.

To handle skew, the windows of a *hot* anchor (one too frequent for a single shard) are partitioned
by their own hash, and a block sends only its first occurrence of each. The three passes over the
blocks reuse one shuffle of the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh32_intdigest

from rungwise.llm.arrays import (
    HASH_MULTIPLIER,
    release_unused_memory,
    mark_run_starts,
    expand_ranges,
    find_runs,
)
from rungwise.llm.buckets import assign_buckets
from rungwise.llm.corpus import document_sort_key, unpack_rows
from rungwise.llm.suffix_array import (
    find_first_occurrences,
    longest_previous_factors,
    sliding_uint64_words,
)

# Sentinel routes for unique and hot anchors. Non-negative routes are shard ids.
_UNIQUE, _CROWDED = -1, -2
# Anchor positions are quantized to units of this many bytes.
_PLACE_BYTES = 128
# Text is hashed in chunks that fit in the CPU cache.
_CHUNK_BYTES = 1 << 15
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("place", "<u2"), ("count", "<u2")])
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ADDED_COLUMNS_SCHEMA = "text string, kept_bytes binary, n_bytes long, removed array<struct<start long, end long>>"


def _sliding_anchors(text: bytes, min_bytes: int) -> np.ndarray:
    """Return the anchor hash of each window in the text."""
    anchor_bytes = max(1, min_bytes * 3 // 5)
    word_bytes = min(8, anchor_bytes)
    words = (sliding_uint64_words(text) << (64 - 8 * word_bytes)) * HASH_MULTIPLIER
    words ^= words >> 32
    count = len(text) - anchor_bytes + 1
    last_offset = anchor_bytes - word_bytes
    hashes = np.zeros(count, np.uint64)
    for offset in (*range(0, last_offset, 8), last_offset):
        hashes += words[offset : offset + count]
        hashes *= HASH_MULTIPLIER
    covered = 1
    n_candidates = min_bytes - anchor_bytes + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _merge_adjacent_ranges(
    starts, lengths, labels
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent ranges with the same label. The ranges must be sorted and disjoint."""
    is_run_start = mark_run_starts(labels)
    is_run_start[1:] |= starts[1:] != (starts + lengths)[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return starts[run_starts], np.add.reduceat(lengths, run_starts), labels[run_starts]


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _trim_to_char_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span to exclude partially covered UTF-8 characters."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


class _DocumentBlock:
    """A block's documents, concatenated in the same deterministic order in every pass.

    A *stretch* is a run of consecutive windows in one document, stored as a start offset and a
    window count.
    """

    def __init__(self, rows: pa.Table, min_bytes: int):
        self.rows = rows.sort_by([("doc", "ascending"), ("text", "ascending")])
        self.min_bytes = min_bytes
        self.docs = self.rows["doc"].to_numpy()
        texts = self.rows["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.text = b"".join(texts)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def pieces(self, starts: np.ndarray, n_windows: np.ndarray) -> list[bytes]:
        ends = starts + n_windows + self.min_bytes - 1
        return [
            self.text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def anchored_stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group windows into stretches by anchor and return starts, window counts and anchors."""
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.uint64))]
        for base in range(0, len(self.text) - self.min_bytes + 1, _CHUNK_BYTES):
            chunk = self.text[base : base + _CHUNK_BYTES + self.min_bytes - 1]
            anchors = _sliding_anchors(chunk, self.min_bytes)
            is_run_start = mark_run_starts(anchors)
            low, high = np.searchsorted(self.offsets, [base, base + len(anchors)])
            is_run_start[self.offsets[low:high] - base] = True
            starts, n_windows = find_runs(is_run_start)
            results.append(
                (starts + base, n_windows, anchors[starts] * HASH_MULTIPLIER)
            )
        starts, n_windows, anchors = map(np.concatenate, zip(*results))
        max_windows = (
            self.offsets[self.row_at(starts) + 1] - starts - self.min_bytes + 1
        )
        is_valid = max_windows > 0
        return (
            starts[is_valid],
            np.minimum(n_windows, max_windows)[is_valid],
            anchors[is_valid],
        )

    def copies(
        self, starts: np.ndarray, n_windows: np.ndarray, batch_bytes: int
    ) -> Iterator:
        """Yield bounded batches of window positions and their first occurrences in the batch."""
        sizes = n_windows + self.min_bytes - 1
        for batch_start, count in zip(
            *find_runs(mark_run_starts(np.cumsum(sizes) // batch_bytes))
        ):
            batch = slice(batch_start, batch_start + count)
            text = b"".join(self.pieces(starts[batch], n_windows[batch]))
            offsets = expand_ranges(
                np.cumsum(sizes[batch]) - sizes[batch], n_windows[batch]
            )
            positions = expand_ranges(starts[batch], n_windows[batch])
            yield positions, positions[
                find_first_occurrences(text, offsets, self.min_bytes)
            ]

    def spans(self, is_duplicate: np.ndarray) -> list[list[tuple[int, int]]]:
        """Return the merged byte ranges covered by duplicate windows in each document."""
        bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = bounds[::2]
        ends = bounds[1::2] + self.min_bytes - 1
        rows = self.row_at(starts)
        starts = starts - self.offsets[rows]
        ends = ends - self.offsets[rows]
        spans = [[] for _ in self.docs]
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            if spans[row] and start <= spans[row][-1][1]:
                start = spans[row].pop()[0]
            spans[row].append((start, end))
        return spans


@dataclass(frozen=True)
class _DeduplicationPasses:
    """The five passes. ``ledgers`` is the number of partitions used to merge anchor counts."""

    min_bytes: int
    shard_bytes: int
    ledgers: int
    shards: int
    row_type: pa.DataType

    def tally_anchors(self, key: tuple, rows: pa.Table) -> pa.Table:
        starts, n_windows, anchors = _DocumentBlock(
            rows, self.min_bytes
        ).anchored_stretches()
        order = np.argsort(anchors)
        run_starts, _ = find_runs(mark_run_starts(anchors[order]))
        distinct_anchors = anchors[order[run_starts]]
        stats = np.empty(len(distinct_anchors), _ANCHOR_COUNT_DTYPE)
        stats["anchor"] = distinct_anchors
        stats["place"] = np.minimum.reduceat(starts[order], run_starts) // _PLACE_BYTES
        # Periodic text has the same anchor over a long stretch, so count it as many occurrences.
        counts = np.add.reduceat(-(-n_windows[order] // self.min_bytes), run_starts)
        stats["count"] = np.minimum(counts, np.iinfo(np.uint16).max)
        partition_ids = ((distinct_anchors >> 32) * self.ledgers >> 32).astype(np.int32)
        run_starts, counts = find_runs(mark_run_starts(partition_ids))
        parts = [
            stats[start : start + count].tobytes()
            for start, count in zip(run_starts, counts)
        ]
        return _table(
            key, ledger=partition_ids[run_starts], tally=pa.array(parts, pa.binary())
        )

    def route_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        """Replace each block's anchor counts with the anchors' routes, in the same order."""
        anchor_counts = anchor_counts.sort_by("block")
        parts = anchor_counts["tally"].to_pylist()
        sizes = np.array([len(part) // _ANCHOR_COUNT_DTYPE.itemsize for part in parts])
        stats = np.frombuffer(b"".join(parts), _ANCHOR_COUNT_DTYPE)
        order = np.argsort(stats["anchor"])
        run_starts, run_lengths = find_runs(mark_run_starts(stats["anchor"][order]))
        counts = np.add.reduceat(stats["count"][order].astype(np.int64), run_starts)
        first_entry = np.minimum.reduceat(order, run_starts)
        # The more frequent an anchor, the smaller the range of positions mapped to its shard.
        hot_threshold = min(
            self.shard_bytes // (2 * _PLACE_BYTES), np.iinfo(np.uint16).max - 1
        )
        shift = (
            np.log2(np.maximum(hot_threshold // counts, 1)).astype(np.uint64) // 4 * 4
        )
        block = np.repeat(anchor_counts["block"].to_numpy(), sizes)[first_entry].astype(
            np.uint64
        )
        shard_key = (block << 8 | shift) << 16 | stats["place"][first_entry] >> shift
        shard = ((shard_key * HASH_MULTIPLIER >> 32) % self.shards).astype(np.int32)
        route = np.select(
            [counts == 1, counts > hot_threshold], [_UNIQUE, _CROWDED], shard
        )
        routes = np.empty(len(stats), "<i4")
        routes[order] = np.repeat(route, run_lengths)
        packed_routes = [
            part.tobytes() for part in np.split(routes, np.cumsum(sizes)[:-1])
        ]
        return anchor_counts.drop_columns("tally").append_column(
            "routes", pa.array(packed_routes)
        )

    def send_pieces(self, key: tuple, rows: pa.Table, routing: pa.Table) -> pa.Table:
        """Assign text segments to shards, and emit hot stretches without text for the last pass."""
        block = _DocumentBlock(rows, self.min_bytes)
        starts, n_windows, anchors = block.anchored_stretches()
        routes = np.frombuffer(
            b"".join(routing.sort_by("ledger")["routes"].to_pylist()), "<i4"
        )
        routes = routes[np.unique(anchors, return_inverse=True)[1]]

        def build_segment_table(starts, n_windows, shards, segments) -> pa.Table:
            return _table(
                key,
                shard=np.asarray(shards, np.int32),
                doc=block.docs[block.row_at(starts)],
                start=starts,
                windows=n_windows,
                piece=pa.array(segments, pa.binary()),
            )

        is_shared = routes >= 0
        is_hot = routes == _CROWDED
        *stretches, shards = _merge_adjacent_ranges(
            starts[is_shared], n_windows[is_shared], routes[is_shared]
        )
        tables = [build_segment_table(*stretches, shards, block.pieces(*stretches))]
        starts, n_windows = starts[is_hot], n_windows[is_hot]
        block_shard = np.full(len(starts), key[0].as_py() % self.shards)
        tables.append(
            build_segment_table(starts, n_windows, block_shard, [None] * len(starts))
        )
        for positions, first_positions in block.copies(
            starts, n_windows, self.shard_bytes
        ):
            distinct = positions[positions == first_positions]
            segments = block.pieces(distinct, np.ones_like(distinct))
            shards = [xxh32_intdigest(segment) % self.shards for segment in segments]
            tables.append(
                build_segment_table(distinct, np.ones_like(distinct), shards, segments)
            )
        return pa.concat_tables(tables)

    def find_repeats(self, shard: pa.Table) -> pa.Table:
        """Find stretches that occur in an earlier document, and pass hot stretches through."""
        has_text = pc.field("piece").is_valid()
        segments = shard.filter(has_text)
        hot_stretches = shard.filter(~has_text)
        n_windows = segments["windows"].to_numpy()
        sizes = n_windows + self.min_bytes - 1
        offsets = np.cumsum(sizes) - sizes
        doc_indices = np.full(sizes.sum(), -1, np.int32)
        doc_ranks = np.unique(segments["doc"].to_numpy(), return_inverse=True)[1]
        doc_indices[expand_ranges(offsets, n_windows)] = np.repeat(doc_ranks, n_windows)
        text = b"".join(segments["piece"].to_pylist())
        is_duplicate = (
            longest_previous_factors(text, doc_indices, self.min_bytes)
            >= self.min_bytes
        )
        bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        segment_idx = np.searchsorted(offsets, bounds[::2], "right") - 1
        duplicates = {
            "block": segments["block"].to_numpy()[segment_idx],
            "start": segments["start"].to_numpy()[segment_idx]
            + bounds[::2]
            - offsets[segment_idx],
            "windows": bounds[1::2] - bounds[::2],
        }
        columns = {
            name: np.append(values, hot_stretches[name].to_numpy())
            for name, values in duplicates.items()
        }
        return pa.table(
            columns
            | {
                "crowded": np.repeat(
                    [False, True], [len(segment_idx), len(hot_stretches)]
                )
            }
        )

    def cut_repeats(self, rows: pa.Table, stretches: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, self.min_bytes)
        stretches = stretches.sort_by("start").select(["start", "windows", "crowded"])
        starts, n_windows, is_hot = (column.to_numpy() for column in stretches.columns)
        is_duplicate = np.zeros(len(block.text), bool)
        for start, count in zip(starts[~is_hot].tolist(), n_windows[~is_hot].tolist()):
            is_duplicate[start : start + count] = True
        for positions, first_positions in block.copies(
            starts[is_hot], n_windows[is_hot], self.shard_bytes
        ):
            in_later_doc = (
                block.docs[block.row_at(positions)]
                > block.docs[block.row_at(first_positions)]
            )
            is_duplicate[positions] = in_later_doc | is_duplicate[first_positions]

        removed_spans = block.spans(is_duplicate)
        texts = []
        kept_bytes = []
        for text, spans in zip(
            block.rows["text"].cast(pa.large_binary()).to_pylist(), removed_spans
        ):
            kept_bytes.append(_remove_spans(text or b"", spans))
            texts.append(
                text
                and _remove_spans(
                    text, [_trim_to_char_boundaries(text, *s) for s in spans]
                )
            )
        return pa.table(
            {
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "kept_bytes": pa.array(kept_bytes, pa.binary()),
                "n_bytes": np.diff(block.offsets),
                "removed": pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
                "row": block.rows["row"].cast(self.row_type),
            }
        )


def _table(key: tuple, **columns) -> pa.Table:
    """Build an Arrow table from the columns, with the source block id as the first column."""
    table = pa.table(columns)
    return table.add_column(0, "block", pa.repeat(key[0], len(table)))


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    The original texts are compared as UTF-8 bytes, and matches never cross document boundaries.
    The result is exact: hashes only determine where bytes are compared. Each output row has:

    - ``n_bytes``: the length of the original text;
    - ``removed``: the maximal removed spans, as half-open byte ranges;
    - ``kept_bytes``: exactly the remaining bytes;
    - ``text``: the remaining text as a string, with partially removed characters kept whole.

    Null and empty texts are unchanged. Duplicates within a document, or between rows with the same
    id, are kept. Null ids sort last. A task processes one block or shard at a time and needs about
    50 times its size in memory. A text longer than a block enlarges its block, but not any shard.
    """
    if min_bytes < 2:
        raise ValueError("a passage has at least two bytes")
    buckets = assign_buckets(docs, ["doc_id", "text"], "text", block_bytes)
    row_type = docs.schema.toNullable()
    passes = _DeduplicationPasses(
        min_bytes,
        shard_bytes,
        ledgers=max(1, math.ceil(buckets.total_bytes / (2 * block_bytes))),
        shards=max(1, math.ceil(buckets.total_bytes / shard_bytes)),
        row_type=to_arrow_type(row_type),
    )
    blocks = buckets.rows.select(
        col("bucket").alias("block"),
        document_sort_key("row.doc_id").alias("doc"),
        col("row.text").alias("text"),
        col("row").withField("text", lit(None).cast("string")).alias("row"),
    ).groupBy("block")
    anchor_counts = blocks.applyInArrow(
        lambda key, rows: release_unused_memory(passes.tally_anchors(key, rows)),
        "block int, ledger int, tally binary",
    )
    routes = anchor_counts.groupBy("ledger").applyInArrow(
        lambda rows: release_unused_memory(passes.route_anchors(rows)),
        "block int, ledger int, routes binary",
    )
    segments = blocks.cogroup(routes.groupBy("block")).applyInArrow(
        lambda key, rows, routing: release_unused_memory(
            passes.send_pieces(key, rows, routing)
        ),
        "block int, shard int, doc long, start long, windows long, piece binary",
    )
    duplicates = segments.groupBy("shard").applyInArrow(
        lambda rows: release_unused_memory(passes.find_repeats(rows)),
        "block int, start long, windows long, crowded boolean",
    )
    deduplicated = blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda rows, stretches: release_unused_memory(
            passes.cut_repeats(rows, stretches)
        ),
        StructType.fromDDL(_ADDED_COLUMNS_SCHEMA).add("row", row_type),
    )
    return unpack_rows(deduplicated)
