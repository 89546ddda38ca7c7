"""Exact substring deduplication using a distributed suffix array.

A window is `length` consecutive bytes of UTF-8 text. A byte is removed if it lies in a window that also occurs earlier:
in a document with a smaller id, or at a lower offset in the same document. Windows are matched against the original
input and may overlap.

A byte-level suffix array would shuffle hundreds of times the corpus size, so the texts are encoded as sequences of
phrases (see `phrases`) and the suffix array is built over those:

1. Drop phrases that occur only once, as no duplicate window can contain them. This leaves passages of repeated phrases.
2. Sort the passages' suffixes with the difference-cover algorithm (see `suffix_array`).
3. Group the windows that start between two phrase boundaries into a block. Where adjacent suffixes share a prefix long
   enough to cover a block, mark all of those blocks except the earliest as duplicates.
4. Compare blocks that share a phrase but not a prefix byte by byte, since duplicates rarely start or end exactly on a
   phrase boundary.

Phrases and prefixes are identified by 64-bit hashes. A hash match only counts as equality between neighbours in sorted
order, so the false positive probability grows linearly with corpus size rather than quadratically.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    arrow_schema,
    rows_to_batches,
    mix,
    concat_ranges,
    batches_to_rows,
    run_starts,
    slice_batches,
    span_hashes,
)
from holdfast.llm.corpus import get_document_texts
from holdfast.llm.packed import (
    PACKED_SCHEMA,
    shuffle_and_map_partitions,
    checkpoint_partitions,
    partition_records,
    flat_map,
    make_records,
    reduce_partitions,
)
from holdfast.llm.phrases import PHRASE, PhraseSplitter
from holdfast.llm.suffix_array import MAX_PARTS, rank_suffixes
from holdfast.session import default_settings, shuffle_partitions
from holdfast.sources.storage import checkpoint

LENGTH = 100
# Skew threshold. A phrase is a hot key if its candidate block count exceeds both this and half the per-task average.
# The windows of a hot key are spread across all tasks.
HOT_BLOCKS = 50_000

# Nine phrases cover nearly every block of typical text. Longer blocks may miss a match and fall back to step 4.
_DEPTH = 9
# Every partition sends a row to every other, so with less text than this, per-row overhead would dominate the shuffle.
_MIN_PART_BYTES = 1 << 20
# Task memory grows with the text per partition. Partitions only exceed this size once their count reaches `MAX_PARTS`.
_PART_BYTES = 8 << 20
_SLICE_BYTES = 256 << 10
_SLICES_AT_ONCE = 32
_BLOCKS_AT_ONCE = 1 << 14
_LOCAL_CROWD = 8
# Every step except the last ends in a checkpoint, after which its shuffle files are no longer needed.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PLACE = np.dtype(PHRASE.descr[1:])
# A block is `count` consecutive windows beginning at `start`. `key` is the first phrase they fully contain.
_BLOCK = np.dtype([("key", "u8"), ("doc_id", "i8"), ("start", "i4"), ("count", "u1")])
_SORTED_BLOCK = np.dtype([*_BLOCK.descr, ("rank", "u8"), ("prefix", "u8")])
_SPANS = "doc_id bigint, start int, end int"


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, as_text: bool = False
) -> DataFrame:
    """Remove repeated substrings, keeping the first occurrence.

    Returns one row per document: `doc_id`, `n_bytes`, `n_removed`, `n_spans` and `kept` (the remaining bytes).

    A removed span can split a multi-byte character. With `as_text`, `kept` is a string with these partial characters
    dropped. Null text is treated as empty. Rows are deduplicated by id, and rows with a null id are dropped.
    """

    def remove_spans(
        doc_id: int, text: bytes, bounds: list[int] | None
    ) -> Iterator[tuple]:
        segments = [
            text[start:end]
            for start, end in batched([0, *(bounds or ()), len(text)], 2)
        ]
        remaining = (
            "".join(segment.decode(errors="ignore") for segment in segments)
            if as_text
            else b"".join(segments)
        )
        yield doc_id, len(text), len(text) - sum(map(len, segments)), len(
            segments
        ) - 1, remaining

    texts = _encode_texts(docs)
    spans = _find_repeated_spans(texts, PhraseSplitter(length), HOT_BLOCKS)
    bounds = spans.groupBy("doc_id").agg(
        F.expr("flatten(sort_array(collect_list(array(start, end)))) AS bounds")
    )
    stats_schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint"
    return flat_map(
        texts.join(bounds, "doc_id", "left"),
        remove_spans,
        f"{stats_schema}, kept {'string' if as_text else 'binary'}",
    )


def find_repeated_spans(
    docs: DataFrame, length: int = LENGTH, hot_blocks: int = HOT_BLOCKS
) -> DataFrame:
    """Return the maximal byte spans to remove, as `doc_id`, `start` and `end` (exclusive)."""
    return checkpoint(
        _find_repeated_spans(_encode_texts(docs), PhraseSplitter(length), hot_blocks)
    )


def _encode_texts(docs: DataFrame) -> DataFrame:
    return get_document_texts(docs).selectExpr("doc_id", "binary(text) AS text")


def _find_repeated_spans(
    texts: DataFrame, phrasing: PhraseSplitter, hot_blocks: int
) -> DataFrame:
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    preferred_n_parts = min(shuffle_partitions(spark), n_bytes // _MIN_PART_BYTES)
    n_parts = min(max(preferred_n_parts, n_bytes // _PART_BYTES + 1), MAX_PARTS)
    with default_settings(spark, _FREE_SHUFFLE_FILES):
        passages = checkpoint_partitions(
            _find_candidate_passages(texts, phrasing, n_parts)
        )
        ranks = rank_suffixes(passages.select("part", "records"), n_parts, _DEPTH).toDF(
            "part", "ranks"
        )
        blocks = checkpoint(
            _compare_neighbours(
                passages.join(ranks.hint("merge"), "part"), phrasing, n_parts
            )
        )
        # Not checkpointed, so that this step and span removal stay in one plan and share a single shuffle of the texts.
        verified_spans = _verify_duplicate_windows(
            texts, blocks.filter("key != 0"), phrasing, n_parts, hot_blocks
        )

    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        verified_spans.unionByName(blocks.filter("key = 0").drop("key"))
        .withColumn("run", F.count_if(F.col("start") > prev_max_end).over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_candidate_passages(
    texts: DataFrame, phrasing: PhraseSplitter, n_parts: int
) -> DataFrame:
    """Find passages of repeated phrases that are long enough to contain a window.

    Returns their phrases in text order for each partition of the documents. `records` holds the phrase keys and
    `places` holds the remaining fields.
    """
    schema = arrow_schema(PACKED_SCHEMA)

    def extract_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for slices in batched(
            slice_batches(batches, "text", _SLICE_BYTES), _SLICES_AT_ONCE
        ):
            phrases = [
                phrasing.phrases(batch["doc_id"].to_numpy(), batch["text"].to_pylist())
                for batch in slices
            ]
            yield from _partition_by_key(np.concatenate(phrases), n_parts)

    def drop_unique_phrases(_: int, phrases: np.ndarray) -> Iterator[tuple]:
        return _partition_by_document(_filter_repeated_keys(phrases), n_parts)

    def build_passages(phrases: np.ndarray) -> dict:
        phrases = _sort_and_deduplicate(phrases)
        first_indices, _, window_counts = _compute_passage_layout(phrases, phrasing)
        phrases = phrases.compress(window_counts[first_indices] > 0)
        return {
            "records": phrases["key"].tobytes(),
            "places": phrases[list(_PLACE.names)].astype(_PLACE).tobytes(),
        }

    # A record's target partition depends on its neighbours, so a retried task must read documents in the same order.
    all_phrases = texts.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: rows_to_batches(extract_phrases(batches), schema), PACKED_SCHEMA
    )
    repeated_phrases = shuffle_and_map_partitions(
        all_phrases, n_parts, PHRASE, drop_unique_phrases
    )
    return reduce_partitions(
        repeated_phrases,
        n_parts,
        PHRASE,
        build_passages,
        "records binary, places binary",
    )


def _compute_passage_layout(
    phrases: np.ndarray, phrasing: PhraseSplitter
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, for each phrase, its passage's first and last phrase indices and its block's candidate window count.

    The count excludes windows that run past the end of the text or contain the unique phrase after the passage.
    """
    starts = phrases["start"].astype(np.int64)
    next_starts = starts + phrases["step"]
    is_passage_start = run_starts(phrases["doc_id"]) | (
        starts != np.roll(next_starts, 1)
    )
    passage_ids = np.cumsum(is_passage_start) - 1
    first_indices = np.flatnonzero(is_passage_start)[passage_ids]
    last_indices = np.flatnonzero(np.roll(is_passage_start, -1))[passage_ids]
    last_window_start = (
        (next_starts + phrases["trail"])[last_indices]
        + phrasing.overlap
        - 1
        - phrasing.length
    )
    return (
        first_indices,
        last_indices,
        np.maximum(np.minimum(last_window_start - starts, 0) + phrases["lead"], 0),
    )


def _compare_neighbours(
    ranked: DataFrame, phrasing: PhraseSplitter, n_parts: int
) -> DataFrame:
    """Return confirmed duplicate spans (`key` 0) and candidate blocks that share their phrase `key` with another."""

    def partition_by_rank(part: int, *buffers: bytes) -> Iterator[tuple]:
        keys, phrases, ranks = map(
            np.frombuffer, buffers, (np.uint64, _PLACE, np.uint64)
        )
        first_indices, last_indices, window_counts = _compute_passage_layout(
            phrases, phrasing
        )
        # A block starts inside the preceding phrase, so it takes the rank of that phrase's suffix.
        indices = np.arange(len(phrases))
        end_offsets = np.cumsum(phrases["step"], dtype=np.int64)
        prefix_ends = np.searchsorted(
            end_offsets,
            end_offsets - phrases["step"] + phrasing.length - phrasing.overlap,
        )
        covered = np.flatnonzero(
            (indices > first_indices) & (prefix_ends <= last_indices)
        )
        location = {
            "doc_id": phrases["doc_id"],
            "start": phrases["start"] - phrases["lead"] + 1,
        }
        blocks = make_records(_SORTED_BLOCK, key=keys, count=window_counts, **location)
        blocks["rank"][covered] = ranks[covered - 1]
        blocks["prefix"][covered] = span_hashes(
            keys, covered - 1, prefix_ends[covered] + 1
        )
        blocks = blocks.compress(window_counts > 0)
        return partition_records(
            blocks, np.where(blocks["rank"], blocks["rank"] >> 32, part)
        )

    def compare_prefixes(_: int, ranked_blocks: np.ndarray) -> Iterator[tuple]:
        ranked_blocks = _sort_and_deduplicate(ranked_blocks)
        rank_order = np.argsort(ranked_blocks["rank"], kind="stable")
        is_group_start = run_starts(ranked_blocks["prefix"][rank_order]) | (
            ranked_blocks["rank"][rank_order] == 0
        )
        # Equal prefixes may span several range partitions. Each one passes its earliest block on to byte comparison.
        is_candidate = np.zeros(len(ranked_blocks), bool)
        is_candidate[
            np.minimum.reduceat(rank_order, np.flatnonzero(is_group_start))
        ] = True
        blocks = make_records(
            _BLOCK, **{name: ranked_blocks[name] for name in _BLOCK.names}
        )
        blocks["key"] *= is_candidate
        yield from _partition_by_key(blocks.compress(is_candidate), n_parts)
        yield from _partition_by_document(blocks.compress(~is_candidate), n_parts)

    def emit_spans(_: int, blocks: np.ndarray) -> Iterator[tuple]:
        duplicates = blocks.compress(blocks["key"] == 0)
        candidates = _filter_repeated_keys(blocks.compress(blocks["key"] != 0))
        yield from (
            (*span, 0)
            for span in _merge_spans(_sort_and_deduplicate(duplicates), phrasing.length)
        )
        ends = candidates["start"] + candidates["count"] + phrasing.length - 1
        columns = (
            candidates["doc_id"],
            candidates["start"],
            ends,
            candidates["key"].view(np.int64),
        )
        yield from zip(*(column.tolist() for column in columns))

    classified_blocks = shuffle_and_map_partitions(
        flat_map(ranked, partition_by_rank), n_parts, _SORTED_BLOCK, compare_prefixes
    )
    return shuffle_and_map_partitions(
        classified_blocks, n_parts, _BLOCK, emit_spans, f"{_SPANS}, key bigint"
    )


def _verify_duplicate_windows(
    texts: DataFrame,
    blocks: DataFrame,
    phrasing: PhraseSplitter,
    n_parts: int,
    hot_blocks: int,
) -> DataFrame:
    """Return the spans of candidate windows whose bytes match an earlier window in a block with the same phrase."""
    length = phrasing.length
    schema = arrow_schema(PACKED_SCHEMA)
    excerpt_dtype = np.dtype(
        [*_BLOCK.descr, ("bytes", f"S{length + phrasing.gap - 1}")]
    )
    # Safe to collect: the threshold allows at most `2 * n_parts` hot keys.
    hot_key_counts = (
        blocks.groupBy("key")
        .count()
        .filter(F.col("count") > max(hot_blocks, blocks.count() / (2 * n_parts)))
    )
    hot_keys = texts.sparkSession.sparkContext.broadcast(
        hot_key_counts.toArrow()["key"].to_numpy().view(np.uint64)
    )

    def extract_excerpts(rows: Iterable[tuple]) -> Iterator[tuple]:
        excerpt_rows = (
            (key % (1 << 64), doc_id, start, end - start - length + 1, text[start:end])
            for doc_id, text, spans in rows
            for start, end, key in spans
        )
        for batch in batched(excerpt_rows, _BLOCKS_AT_ONCE):
            excerpts = np.array(list(batch), excerpt_dtype)
            is_hot = np.isin(excerpts["key"], hot_keys.value)
            yield from partition_records(
                excerpts[~is_hot], excerpts["key"][~is_hot] % n_parts
            )
            if is_hot.any():
                windows, contents, offsets = _hash_windows(excerpts[is_hot], length)
                fields = {name: windows[name] for name in _BLOCK.names}
                yield from _partition_by_key(
                    make_records(excerpt_dtype, bytes=contents[offsets], **fields),
                    n_parts,
                )

    def compare_windows(_: int, excerpts: np.ndarray) -> Iterator[tuple]:
        buckets = mix(excerpts["key"]) % (len(excerpts) // _BLOCKS_AT_ONCE + 1)
        for bucket in np.unique(buckets):
            windows, contents, offsets = _hash_windows(
                _sort_and_deduplicate(excerpts.compress(buckets == bucket)), length
            )
            order = np.argsort(windows["key"], kind="stable")
            is_duplicate = np.zeros(len(windows), bool)
            hash_matches = np.flatnonzero(~run_starts(windows["key"][order]))
            for batch in np.array_split(
                hash_matches, len(hash_matches) // _BLOCKS_AT_ONCE + 1
            ):
                is_duplicate[order[batch]] = (
                    contents[offsets[order[batch]]]
                    == contents[offsets[order[batch - 1]]]
                )
            yield from _merge_spans(windows.compress(is_duplicate), length)

    spans_by_doc = blocks.groupBy("doc_id").agg(
        F.expr("sort_array(collect_set(array(start, end, key))) AS wanted")
    )
    texts_with_spans = texts.join(spans_by_doc, "doc_id").sortWithinPartitions("doc_id")
    excerpts = texts_with_spans.mapInArrow(
        lambda batches: rows_to_batches(
            extract_excerpts(batches_to_rows(batches)), schema
        ),
        PACKED_SCHEMA,
    )
    return shuffle_and_map_partitions(
        excerpts, n_parts, excerpt_dtype, compare_windows, _SPANS
    )


def _hash_windows(
    excerpts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand excerpts into single-window blocks keyed by window hash.

    Returns `(windows, contents, offsets)`, where `contents[offsets]` gives the bytes of each window.
    """
    data = np.ascontiguousarray(excerpts["bytes"]).view(np.uint8)
    counts = excerpts["count"].astype(np.int64)
    offsets = concat_ranges(
        np.arange(len(excerpts)) * excerpts["bytes"].itemsize, counts
    )
    location = {
        "doc_id": np.repeat(excerpts["doc_id"], counts),
        "start": concat_ranges(excerpts["start"], counts),
    }
    windows = make_records(
        _BLOCK, key=span_hashes(data, offsets, offsets + length), count=1, **location
    )
    return (
        windows,
        np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1),
        offsets,
    )


def _partition_by_key(records: np.ndarray, n_parts: int) -> Iterator[tuple]:
    """Partition records, given in text order, so each is co-located with another of the same key, if one exists.

    A key may occur in most documents, so locally frequent keys are salted to avoid skew. Only the group's first record
    goes to the key's own partition, while the whole group, including that first record, goes to a salted partition.
    """
    order = np.argsort(records["key"])
    group_starts = np.flatnonzero(run_starts(records["key"][order]))
    group_sizes = np.diff(group_starts, append=len(records))
    is_frequent = np.zeros(len(records), bool)
    is_frequent[order] = np.repeat(group_sizes >= _LOCAL_CROWD, group_sizes)
    first_records = records.take(
        np.minimum.reduceat(order, group_starts)[group_sizes >= _LOCAL_CROWD]
    )
    salted_keys = mix(records["key"] + records["doc_id"][:1].astype(np.uint64))
    partition_keys = np.concatenate(
        [np.where(is_frequent, salted_keys, records["key"]), first_records["key"]]
    )
    return partition_records(
        np.concatenate([records, first_records]), partition_keys % n_parts
    )


def _partition_by_document(records: np.ndarray, n_parts: int) -> Iterator[tuple]:
    return partition_records(
        records, mix(records["doc_id"].astype(np.uint64)) % n_parts
    )


def _filter_repeated_keys(records: np.ndarray) -> np.ndarray:
    order = np.argsort(records["key"])
    is_group_start = run_starts(records["key"][order])
    return records.take(order[~(is_group_start & np.roll(is_group_start, -1))])


def _sort_and_deduplicate(records: np.ndarray) -> np.ndarray:
    """Sort and deduplicate records by document id and start offset."""
    doc_indices = np.unique(records["doc_id"], return_inverse=True)[1]
    sort_keys = doc_indices << 32 | records["start"]
    order = np.argsort(sort_keys)
    return records.take(order[run_starts(sort_keys[order])])


def _merge_spans(blocks: np.ndarray, length: int) -> Iterator[tuple]:
    """Return the byte spans covered by blocks, merging overlapping or adjacent ones. Blocks must be in text order."""
    ends = blocks["start"].astype(np.int64) + blocks["count"] + length - 1
    is_span_start = run_starts(blocks["doc_id"]) | (blocks["start"] > np.roll(ends, 1))
    return zip(
        blocks["doc_id"][is_span_start].tolist(),
        blocks["start"][is_span_start].tolist(),
        ends[np.roll(is_span_start, -1)].tolist(),
    )
