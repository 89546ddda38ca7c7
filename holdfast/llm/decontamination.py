"""Benchmark decontamination of training documents, using spaced seeds to tolerate token substitutions.

Tokens are lowercased alphanumeric runs, so matching ignores punctuation, whitespace and case. Each Chinese or Japanese
character is its own token. A document overlaps an item if they share an aligned run of `window` tokens with at most
`substitutions` mismatches. An item with fewer than `window - substitutions` tokens must match in full, and an item
shorter than every mask is too short to indicate contamination and never matches.

A mask hashes the tokens at its `#` positions and ignores those at `-`. The masks are chosen so that, for every overlap,
at least one of them avoids all substitutions at some offset. Joining documents to items on these hashes therefore has
no false negatives. Each candidate match is then verified against its surrounding tokens.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array
from holdfast.llm.arrays import arrow_schema, mix, slice_batches, span_hashes
from holdfast.llm.corpus import (
    select_id_and_text,
    get_document_texts,
    exclude_documents,
)
from holdfast.operators.joins import BROADCAST_BYTES, join_on_key, size_in_bytes
from holdfast.sources.storage import checkpoint

# Document seeds are prefiltered with a Bloom filter of the benchmark seeds, so only likely matches are joined. The
# filter is capped at 32 MB; a benchmark that needs more only sends more false positives to the join.
_MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 128
_PROBE_SHIFTS = (0, 12, 24, 36)

# Code points of kana and common Chinese characters, which are written without spaces.
_UNSPACED = range(0x3040, 0xA000)
_SLICE_BYTES = 256 << 10
_SEEDS = "id bigint, n_tokens int, position int, seed bigint, context array<bigint>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks, which are validated to detect every qualifying overlap."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#-######", "###-####", "####--#--##")

    def __post_init__(self):
        for replaced in map(set, combinations(range(self.window), self.substitutions)):
            shifts = (
                (offsets, shift)
                for offsets in self.places
                for shift in range(self.window - offsets[-1])
            )
            if not any(
                replaced.isdisjoint(offset + shift for offset in offsets)
                for offsets, shift in shifts
            ):
                raise ValueError(
                    f"The masks would miss an overlap with substitutions at {sorted(replaced)}"
                )

    @property
    def places(self) -> list[list[int]]:
        """The offsets of the tokens hashed by each mask."""
        return [
            [offset for offset, char in enumerate(mask.strip("-")) if char == "#"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it, in tokens."""
        return self.window - 1 - min(offsets[-1] for offsets in self.places)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlap between a document and an item in `benchmark` (`item_id`, `text`).

    The output columns are `doc_id`, `item_id`, `item_tokens` (the item length), and `first_token` and `last_token`
    (zero-based positions in the document). Items are deduplicated by text, keeping the smallest ID. Items with a null
    ID can still match. Null and empty texts never match.
    """
    return _compute_overlaps(get_document_texts(docs), benchmark, seeds)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` (items matched) and `longest_overlap` (in tokens) for each document.

    Input rows are deduplicated by ID, and rows with a null ID are excluded.
    """
    texts = get_document_texts(docs)
    length = F.col("last_token") - F.col("first_token") + 1
    by_item = (
        _compute_overlaps(texts, benchmark, seeds)
        .groupBy("doc_id", "item_id")
        .agg(F.max(length).alias("tokens"))
    )
    by_document = by_item.groupBy("doc_id").agg(
        F.count("*").alias("items"), F.max("tokens").alias("tokens")
    )
    return texts.join(by_document, "doc_id", "left").selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "nvl(items, 0) AS n_items",
        "nvl(tokens, 0) AS longest_overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap any benchmark item. Rows with a null ID are kept.

    If any row overlaps, all rows with its ID are dropped. Which item matched is irrelevant here, so text shared by
    many items, such as the instruction before each question, is searched once rather than once per item.
    """
    item_seeds = checkpoint(
        _build_item_seeds(benchmark, seeds)
        .select("seed", "item_context", "needed")
        .distinct()
    )
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    return exclude_documents(
        docs, _verified_hits(texts, item_seeds, seeds).select("doc_id").distinct()
    )


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    return (
        _verified_hits(texts, checkpoint(_build_item_seeds(benchmark, seeds)), seeds)
        .groupBy(
            "doc_id",
            "item_id",
            "item_tokens",
            F.expr("position - item_position AS shift"),
        )
        .agg(
            F.min("first_token").alias("first_token"),
            F.max("last_token").alias("last_token"),
        )
        .drop("shift")
    )


def _build_item_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Build the seeds for each distinct item. `needed` is the number of matching tokens required for an overlap."""
    items = benchmark.selectExpr(
        "bigint(item_id) AS id", "string(text) AS text"
    ).filter("text IS NOT NULL")
    seed_table = _build_seed_table(
        items.groupBy("text").agg(F.min("id").alias("id")), seeds
    )
    item_seeds = seed_table.toDF(
        "item_id", "item_tokens", "item_position", "seed", "item_context"
    )
    return item_seeds.withColumn(
        "needed", F.least("item_tokens", F.lit(seeds.window - seeds.substitutions))
    )


def _verified_hits(
    texts: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the seed matches that are part of an overlap, with its `first_token` and `last_token` near the seed."""
    bloom = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    doc_seeds = _build_seed_table(
        texts.withColumnRenamed("doc_id", "id"), seeds, bloom
    ).withColumnRenamed("id", "doc_id")
    if size_in_bytes(item_seeds) <= BROADCAST_BYTES:
        hits = doc_seeds.join(F.broadcast(item_seeds), "seed")
    else:
        # Skew detection scans its input several times, so checkpoint to hash the texts only once.
        hits = join_on_key([checkpoint(doc_seeds), item_seeds], ["seed"])

    # `same` holds the positions where the two contexts match. An overlap requires `needed` of them within one window.
    last_index = seeds.reach + seeds.window - 1
    matches = f"filter(sequence(0, {last_index}), i -> context[i] = item_context[i] AND context[i] != 0)"
    starts = f"filter(same, (place, i) -> get(same, i + needed - 1) - place < {seeds.window})"
    ends = f"filter(same, (place, i) -> place - get(same, i - needed + 1) < {seeds.window})"
    span = f"""named_struct('first_token', position - {seeds.reach} + array_min({starts}),
                            'last_token', position - {seeds.reach} + array_max({ends}))"""
    # The single-element array evaluates `same` once, whereas a column would be inlined at every use.
    return hits.selectExpr(
        "*", f"inline(transform(array({matches}), same -> {span}))"
    ).filter("first_token IS NOT NULL")


def _build_seed_table(
    texts: DataFrame, seeds: SpacedSeeds, bloom: Broadcast | None = None
) -> DataFrame:
    """Return the seeds that pass the optional Bloom filter, each with a zero-padded context of token hashes."""
    schema = arrow_schema(_SEEDS)
    context_offsets = np.arange(-seeds.reach, seeds.window)
    weights = (
        mix(np.arange(1, len(seeds.masks) * seeds.window + 1, dtype=np.uint64)).reshape(
            len(seeds.masks), -1
        )
        | 1
    )

    def compute_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding_table = _build_case_folding_table()
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            hashes, counts = _hash_tokens(batch["text"].to_pylist(), folding_table)
            # Pad each text with a window of zeros on both sides so seeds and contexts never cross into another text.
            starts = np.cumsum(counts + seeds.window) - counts
            tokens = np.zeros(starts[-1] + counts[-1] + seeds.window, np.uint64)
            tokens[
                np.arange(len(hashes))
                + np.repeat(seeds.window * np.arange(1, len(counts) + 1), counts)
            ] = hashes
            n_positions = len(tokens) - seeds.window
            for mask_offsets, mask_weights in zip(seeds.places, weights):
                codes = sum(
                    tokens[offset : offset + n_positions] * mask_weights[offset]
                    for offset in mask_offsets
                )
                pos = (
                    np.arange(n_positions)
                    if bloom is None
                    else _probe_bloom_filter(codes, bloom.value)
                )
                pos = pos[(tokens[pos] != 0) & (tokens[pos + mask_offsets[-1]] != 0)]
                row_idx = np.searchsorted(starts, pos, side="right") - 1
                contexts = tokens[pos[:, None] + context_offsets].view(np.int64).ravel()
                list_offsets = np.arange(len(pos) + 1, dtype=np.int32) * len(
                    context_offsets
                )
                columns = [
                    batch["id"].take(row_idx),
                    counts[row_idx],
                    pos - starts[row_idx],
                    codes[pos].view(np.int64),
                ]
                yield pa.record_batch(
                    [*columns, pa.ListArray.from_arrays(list_offsets, contexts)],
                    schema=schema,
                )

    return texts.mapInArrow(compute_seeds, _SEEDS)


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the item seeds and return its bits packed into bytes."""
    n_bits = min(
        64 << (item_seeds.count() * _FILTER_BITS_PER_SEED // 64).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = array(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}" for shift in _PROBE_SHIFTS
    )
    by_word = item_seeds.selectExpr(f"explode({probes}) AS probe").groupBy(
        F.shiftright("probe", 6).alias("word")
    )
    nonzero_words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(probe % 64))) AS bits")
    ).toArrow()
    words = np.zeros(n_bits // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def _probe_bloom_filter(codes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the hash codes that may be in the Bloom filter."""
    indices = None
    for shift in _PROBE_SHIFTS:
        probes = ((codes >> shift) & (8 * len(bloom) - 1)).view(np.int64)
        passed = np.flatnonzero(
            (bloom.take(probes >> 3) >> (probes.astype(np.uint8) & 7) & 1).view(bool)
        )
        codes = codes[passed]
        indices = passed if indices is None else indices[passed]
    return indices


def _hash_tokens(
    texts: list[str], folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a flat array of non-zero token hashes and the token count of each text."""
    code_points = folding_table.take(
        np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
    )
    in_token = code_points != 0
    joinable = in_token & (
        (code_points < _UNSPACED.start) | (code_points >= _UNSPACED.stop)
    )
    boundaries = ~(joinable[:-1] & joinable[1:])
    starts = np.flatnonzero(boundaries & in_token[1:]) + 1
    ends = np.flatnonzero(boundaries & in_token[:-1]) + 1
    counts = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    return np.maximum(span_hashes(code_points, starts, ends), 1), counts


def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to 0."""
    code_points = np.arange(0x110000, dtype="<u4")
    table = np.where(np.strings.isalnum(code_points.view("<U1")), code_points, 0)
    uppercase = np.flatnonzero(np.strings.isupper(table.view("<U1")))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table
