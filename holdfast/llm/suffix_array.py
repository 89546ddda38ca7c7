"""Distributed suffix sorting with the difference cover {1, 2} modulo 3.

This is DC3 (Kärkkäinen and Sanders, 2003) with sample sorts in place of radix sorts (Kulla and Sanders, 2007):

1. Sort and rank the triples of symbols that start at positions 1 and 2 modulo 3.
2. Recursively sort the suffixes of the reduced string formed by those ranks. This ranks two thirds of all suffixes.
3. Merge in the remaining third. For any two suffixes, an offset of at most two symbols puts both on ranked positions.

The recursion stops when the required depth is at most three symbols, since ranking all triples then ranks the suffixes.

Every sort is distributed across all tasks. Only the sample used to choose the range boundaries, a few records per task,
is collected to the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from holdfast.llm.packed import (
    shuffle_and_map_partitions,
    checkpoint_partitions,
    partition_records,
    flat_map,
    make_records,
    reduce_partitions,
)

# These limits cap the broadcast splitters at 48 MB and the collected sample at four times that.
MAX_PARTS = 1 << 20
_MAX_SAMPLES = 1 << 22

_SAMPLES_PER_PART = 32
# An origin packs (partition, index in its string) into 64 bits. A rank packs (sort range, position in that range).
_SHIFT = 32
_TRIPLE = np.dtype(
    [(name, "u8") for name in ("first", "second", "third", "origin", "rank")]
)
_SUFFIX = np.dtype(
    [(name, "u8") for name in ("first", "second", "rank", "rank_1", "rank_2", "origin")]
)
_RANKED = np.dtype([("origin", "u8"), ("rank", "u8")])

# Sort keys for comparing two suffixes, by their positions modulo 3. `rank_k` is the rank of the suffix k symbols later.
_MERGE_KEYS = (
    ((0,), (0, 1), ("first", "rank_1")),
    ((1,), (0,), ("first", "rank_1")),
    ((0,), (2,), ("first", "second", "rank_2")),
    ((2,), (0,), ("first", "second", "rank_2")),
    ((1, 2), (1, 2), ("rank",)),
)


def rank_suffixes(strings: DataFrame, n_parts: int, depth: int) -> DataFrame:
    """Rank the suffixes of all strings globally by their first `depth` symbols.

    `strings` has at most one row for each `part` below `n_parts`, with positive 64-bit symbols in `records`. The
    result has the same schema, with each symbol replaced by its suffix's rank. Ranks are not contiguous, and suffixes
    that share their first `depth` symbols are adjacent in arbitrary order.
    """
    if depth <= 3:
        return checkpoint_partitions(_rank_triples(strings, n_parts, np.arange))
    reduced_strings = checkpoint_partitions(
        _rank_triples(strings, n_parts, _sample_positions)
    )
    sample_ranks = rank_suffixes(reduced_strings, n_parts, -(-depth // 3))
    return checkpoint_partitions(
        _merge(
            strings.join(sample_ranks.toDF("part", "ranks").hint("merge"), "part"),
            n_parts,
        )
    )


def _rank_triples(
    strings: DataFrame, n_parts: int, positions: Callable[[int], np.ndarray]
) -> DataFrame:
    """Rank the triples that start at `positions(n)` in each string of n symbols.

    Equal triples get equal ranks. Triples frequent enough to be splitters are ranked in their source partitions
    instead of being shuffled to a single one.
    """
    splitters = _compute_splitters(
        strings,
        partial(_build_triples, positions=positions),
        _TRIPLE,
        _triple_keys,
        n_parts,
    )

    def partition_by_range(part: int, symbols: bytes) -> Iterator[tuple]:
        triples = _build_triples(part, symbols, positions)
        keys = _triple_keys(triples)
        bounds = _triple_keys(splitters.value)
        range_ids = np.searchsorted(bounds, keys, side="right")
        is_splitter = range_ids > np.searchsorted(bounds, keys)
        triples["rank"] = is_splitter * range_ids << _SHIFT
        return partition_records(triples, np.where(is_splitter, part, range_ids))

    def assign_ranks(part: int, triples: np.ndarray) -> Iterator[tuple]:
        ranks = triples["rank"].copy()
        is_unranked = triples["rank"] == 0
        ranks[is_unranked] = (
            (part << _SHIFT)
            + 1
            + np.unique(_triple_keys(triples)[is_unranked], return_inverse=True)[1]
        )
        return _partition_by_origin(triples, ranks)

    return _restore_string_order(
        shuffle_and_map_partitions(
            flat_map(strings, partition_by_range), n_parts, _TRIPLE, assign_ranks
        ),
        n_parts,
    )


def _merge(strings_and_ranks: DataFrame, n_parts: int) -> DataFrame:
    splitters = _compute_splitters(
        strings_and_ranks,
        _build_suffixes,
        _SUFFIX,
        lambda sample: _count_smaller(sample, sample),
        n_parts,
    )

    def partition_by_range(*row) -> Iterator[tuple]:
        suffixes = _build_suffixes(*row)
        return partition_records(suffixes, _count_smaller(suffixes, splitters.value))

    def assign_ranks(part: int, suffixes: np.ndarray) -> Iterator[tuple]:
        return _partition_by_origin(
            suffixes, (part << _SHIFT) + 1 + _count_smaller(suffixes, suffixes)
        )

    return _restore_string_order(
        shuffle_and_map_partitions(
            flat_map(strings_and_ranks, partition_by_range),
            n_parts,
            _SUFFIX,
            assign_ranks,
        ),
        n_parts,
    )


def _count_smaller(suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Count how many of `others` sort before each suffix. Ties are broken by origin to spread them across ranges."""
    counts = np.zeros(len(suffixes), np.int64)
    suffix_residues, other_residues = (
        records["origin"].astype(np.uint32) % 3 for records in (suffixes, others)
    )
    for suffix_classes, other_classes, fields in _MERGE_KEYS:
        mask = np.isin(suffix_residues, suffix_classes)
        bounds = np.sort(
            _encode_sort_keys(
                others.compress(np.isin(other_residues, other_classes)),
                *fields,
                "origin",
            )
        )
        counts[mask] += np.searchsorted(
            bounds, _encode_sort_keys(suffixes.compress(mask), *fields, "origin")
        )
    return counts


def _sample_positions(n_symbols: int) -> np.ndarray:
    """Return the positions equal to 1 modulo 3, followed by those equal to 2 modulo 3.

    Both sequences extend into the padding, which acts as their terminator in the reduced string.
    """
    starts = np.arange(0, n_symbols + 1, 3)
    return np.concatenate([starts + 1, starts + 2])


def _build_triples(
    part: int, symbols: bytes, positions: Callable[[int], np.ndarray]
) -> np.ndarray:
    padded = np.frombuffer(symbols + bytes(40), np.uint64)
    starts = positions(len(symbols) // 8)
    origins = (part << _SHIFT) + np.arange(len(starts))
    return make_records(
        _TRIPLE,
        first=padded[starts],
        second=padded[starts + 1],
        third=padded[starts + 2],
        origin=origins,
    )


def _build_suffixes(part: int, symbols: bytes, sample_ranks: bytes) -> np.ndarray:
    padded = np.frombuffer(symbols + bytes(8), np.uint64)
    n = len(symbols) // 8
    ranks = np.zeros(n + 3, np.uint64)
    ranks[_sample_positions(n)] = np.frombuffer(sample_ranks, np.uint64)
    ranks[n:] = 0
    rank_fields = {
        "rank": ranks[:n],
        "rank_1": ranks[1 : n + 1],
        "rank_2": ranks[2 : n + 2],
    }
    origins = (part << _SHIFT) + np.arange(n)
    return make_records(
        _SUFFIX, first=padded[:n], second=padded[1:], origin=origins, **rank_fields
    )


def _compute_splitters(
    rows: DataFrame,
    build_records: Callable,
    dtype: np.dtype,
    get_sort_keys: Callable,
    n_parts: int,
) -> Broadcast:
    """Sample the records and broadcast up to `n_parts - 1` sorted splitters that define roughly equal-sized ranges."""
    samples_per_part = min(_MAX_SAMPLES // n_parts, _SAMPLES_PER_PART)

    def sample_partition(part: int, *values) -> Iterator[tuple]:
        if len(records := build_records(part, *values)):
            indices = np.random.default_rng(part).integers(
                len(records), size=samples_per_part
            )
            yield len(records), records[indices].tobytes()

    samples = sorted(
        (row.n, bytes(row.records))
        for row in flat_map(
            rows, sample_partition, "n bigint, records binary"
        ).collect()
    )
    records = np.frombuffer(b"".join(sample for _, sample in samples), dtype)
    order = np.argsort(get_sort_keys(records), kind="stable")
    cum_weights = np.repeat([n for n, _ in samples], samples_per_part)[order].cumsum()
    splitter_indices = (
        order[
            np.searchsorted(
                cum_weights, cum_weights[-1] * np.arange(1, n_parts) / n_parts
            )
        ]
        if samples
        else order
    )
    return rows.sparkSession.sparkContext.broadcast(records[splitter_indices])


def _partition_by_origin(records: np.ndarray, ranks: np.ndarray) -> Iterator[tuple]:
    return partition_records(
        make_records(_RANKED, origin=records["origin"], rank=ranks),
        records["origin"] >> _SHIFT,
    )


def _restore_string_order(ranked: DataFrame, n_parts: int) -> DataFrame:
    def order_by_origin(records: np.ndarray) -> dict:
        ranks = np.empty(len(records), np.uint64)
        ranks[records["origin"].astype(np.uint32)] = records["rank"]
        return {"records": ranks.tobytes()}

    return reduce_partitions(ranked, n_parts, _RANKED, order_by_origin)


def _triple_keys(triples: np.ndarray) -> np.ndarray:
    return _encode_sort_keys(triples, "first", "second", "third")


def _encode_sort_keys(records: np.ndarray, *fields: str) -> np.ndarray:
    """Encode the given fields as byte strings that sort in the same order as the field tuples."""
    return (
        np.stack([records[name] for name in fields], axis=1, dtype=">u8")
        .view(f"S{8 * len(fields)}")
        .ravel()
    )
