"""Check the distributed suffix array, phrase splitting and substring deduplication against brute-force references."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import substring_dedup, suffix_array
from holdfast.llm.packed import PACKED_SCHEMA
from holdfast.llm.phrases import PHRASE, PhraseSplitter
from holdfast.llm.suffix_array import rank_suffixes
from holdfast.sources.tables import create_local_df
from tests.helpers import get_physical_plan, collect_sorted, session_settings
from tests.llm.corpora import collect_by_id, documents, random_text


def reference_spans(texts: dict, length: int) -> list[tuple]:
    seen, spans = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans += [
            (doc_id, *match.span()) for match in re.finditer(b"x+", duplicate_mask)
        ]
    return spans


def make_overlapping_texts(seed: int, length: int) -> dict:
    """Generate texts sharing substrings of roughly `length`, with character runs, periodic patterns and duplicates."""
    rng = Random(seed)
    source = random_text(rng, 600, "bb")
    shared_text = random_text(rng, length // 4)

    def make_fragment() -> str:
        start = rng.randrange(len(source))
        size = rng.randint(length // 2, 3 * length)
        candidates = [
            source[start : start + size],
            random_text(rng, 3),
            shared_text,
            "\0" * size,
            "ab." * (size // 3),
        ]
        return rng.choices(candidates, [8, 8, 4, 1, 1])[0]

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(0, 8))) for _ in range(150)
    ]
    edge_cases = ["z" * (length - 1), "z" * length, "z" * length, "y" * (length + 1)]
    return dict(
        zip(
            rng.sample(range(-500, 500), 200),
            texts + texts[:6] + [texts[7]] * 40 + edge_cases,
        )
    )


@pytest.mark.parametrize(
    ("length", "hot_blocks"), [(100, substring_dedup.HOT_BLOCKS), (100, 0), (21, 0)]
)
def test_spans_match_sliding_window_reference(spark, monkeypatch, length, hot_blocks):
    monkeypatch.setattr(substring_dedup, "_MIN_PART_BYTES", 1)
    texts = make_overlapping_texts(hot_blocks, length)
    spans_df = substring_dedup.find_repeated_spans(
        documents(spark, texts), length, hot_blocks
    )
    assert collect_sorted(spans_df) == reference_spans(texts, length)


def test_deduplicated_text_is_valid_utf8(spark):
    shared_text = random_text(Random(1), 30)
    # Both accented letters have the same leading UTF-8 byte, so the duplicate span ends mid-character.
    deduplicated_df = substring_dedup.remove_repeats(
        documents(spark, [f"{shared_text}é", f"1{shared_text}è2"]), as_text=True
    )
    expected = {0: (0, 0, f"{shared_text}é"), 1: (len(shared_text) + 1, 1, "12")}
    assert collect_by_id(deduplicated_df, "n_removed", "n_spans", "kept") == expected


def test_handles_null_or_empty_texts_and_duplicate_or_null_ids(spark):
    text = "".join(map(str, range(100)))
    rows = [(None, text), (1, None), (2, ""), (3, text), (3, text), (4, "!"), (4, text)]
    deduplicated_df = substring_dedup.remove_repeats(
        create_local_df(spark, rows, "doc_id bigint, text string"), as_text=True
    )
    assert collect_sorted(deduplicated_df) == [
        (1, 0, 0, 0, ""),
        (2, 0, 0, 0, ""),
        (3, 190, 0, 0, text),
        (4, 190, 190, 1, ""),
    ]


def test_joins_ranks_to_phrases_without_shuffle(spark, monkeypatch):
    plans = []

    def capture_plan(func):
        return lambda joined_df, *args: plans.append(
            get_physical_plan(joined_df)
        ) or func(joined_df, *args)

    monkeypatch.setattr(substring_dedup, "_MIN_PART_BYTES", 1)
    monkeypatch.setattr(suffix_array, "_merge", capture_plan(suffix_array._merge))
    monkeypatch.setattr(
        substring_dedup,
        "_compare_neighbours",
        capture_plan(substring_dedup._compare_neighbours),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
        substring_dedup.find_repeated_spans(
            documents(spark, make_overlapping_texts(1, 100))
        )
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert len(plans) > 1 and all(
        "Join" in plan and "Exchange" not in plan for plan in plans
    )


def test_comparison_and_removal_reuse_text_shuffle(spark, tmp_path):
    texts = make_overlapping_texts(2, 100)
    path = str(tmp_path / "documents")
    documents(spark, texts).write.parquet(path)
    expected_removed = dict.fromkeys(texts, 0)
    for doc_id, start, end in reference_spans(texts, 100):
        expected_removed[doc_id] += end - start
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = substring_dedup.remove_repeats(spark.read.parquet(path))
        assert {
            row.doc_id: row.n_removed for row in deduplicated_df.collect()
        } == expected_removed
    assert re.search(
        r"ReusedExchange \[doc_id#\w+, text#", get_physical_plan(deduplicated_df)
    )


def test_ranks_order_suffixes_across_all_strings(spark):
    rng, depth = np.random.default_rng(1), 20
    strings = [rng.integers(1, 3, size) for size in (1, 2, 300, 301, 302)] + [
        np.ones(900, int)
    ]
    packed_df = create_local_df(
        spark,
        [
            (partition_id, s.astype("u8").tobytes())
            for partition_id, s in enumerate(strings)
        ],
        PACKED_SCHEMA,
    )
    ranks = collect_by_id(rank_suffixes(packed_df, 6, depth), "records")
    ranked = sorted(
        (rank, symbols[start : start + depth].tolist())
        for partition_id, symbols in enumerate(strings)
        for start, rank in enumerate(np.frombuffer(ranks[partition_id], "u8").tolist())
    )
    assert len(ranked) == sum(map(len, strings))
    assert all(
        a <= b and (rank_a < rank_b or a == b)
        for (rank_a, a), (rank_b, b) in zip(ranked, ranked[1:])
    )
    # Half of the suffixes are runs of ones. Despite this skew, each range partition must hold under a third of the total.
    assert np.bincount([rank >> 32 for rank, _ in ranked]).max() < len(ranked) / 3


@pytest.mark.parametrize(("depth", "n_merges"), [(3, 0), (9, 1)])
def test_skips_merge_for_last_three_symbols_of_depth(
    spark, monkeypatch, depth, n_merges
):
    merge_calls = []
    original_merge = suffix_array._merge
    monkeypatch.setattr(
        suffix_array,
        "_merge",
        lambda *args: merge_calls.append(1) or original_merge(*args),
    )
    strings = [
        np.random.default_rng(size).integers(1, 3, size)
        for size in (0, 1, 2, 3, 600, 601, 602)
    ]
    packed_df = create_local_df(
        spark,
        [
            (partition_id, s.astype("u8").tobytes())
            for partition_id, s in enumerate(strings)
        ],
        PACKED_SCHEMA,
    )
    ranked = sorted(
        (rank, strings[partition_id][start : start + depth].tolist())
        for partition_id, ranks in rank_suffixes(
            packed_df, len(strings), depth
        ).collect()
        for start, rank in enumerate(np.frombuffer(ranks, "u8").tolist())
    )
    assert len(ranked) == sum(map(len, strings)) and len(merge_calls) == n_merges
    assert all(
        a <= b and (rank_a < rank_b or a == b)
        for (rank_a, a), (rank_b, b) in zip(ranked, ranked[1:])
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("ab\0", max_size=120) | st.text(max_size=60), min_size=1, max_size=4
    ),
    st.integers(4, 40),
)
def test_identical_windows_share_first_complete_phrase(texts, length):
    splitter = PhraseSplitter(length)
    encoded = [text.encode() for text in texts]
    first_phrases = {}
    phrases = splitter.phrases(np.arange(len(texts)), encoded)
    for doc_id, data in enumerate(encoded):
        for start in range(len(data) - length + 1):
            phrase = phrases[
                (phrases["doc_id"] == doc_id) & (phrases["start"] >= start)
            ][0]
            offset_and_key = int(phrase["start"]) - start, phrase["key"]
            assert (
                offset_and_key[0] < phrase["lead"]
                and offset_and_key[0] + int(phrase["step"]) + splitter.overlap <= length
            )
            assert (
                first_phrases.setdefault(data[start : start + length], offset_and_key)
                == offset_and_key
            )


def test_hot_phrase_key_does_not_skew_partitions():
    partition_sizes = np.zeros(50, int)
    for task in range(200):
        phrases = np.zeros(100, PHRASE)
        phrases["key"], phrases["doc_id"] = 7, 100 * task + np.arange(100)
        for partition_id, packed in substring_dedup._partition_by_key(phrases, 50):
            partition_sizes[partition_id] += len(packed) // PHRASE.itemsize
    assert partition_sizes.max() < 0.1 * partition_sizes.sum()
