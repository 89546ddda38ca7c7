"""Tests for spaced-seed decontamination, checked against a brute-force sliding-window reference."""

import re
from itertools import combinations
from random import Random

import pytest

from holdfast.llm import decontamination, jobs
from holdfast.llm.decontamination import (
    SpacedSeeds,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from holdfast.sources.tables import create_local_df
from tests.helpers import collect_sorted
from tests.llm.corpora import collect_by_id, documents

WORDS = [f"w{number}" for number in range(20)]


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def reference_overlaps(document: list[str], item: list[str]) -> bool:
    for offset in range(-len(item), len(document)):
        matches = [
            0 <= offset + i < len(document) and document[offset + i] == word
            for i, word in enumerate(item)
        ]
        if len(item) >= 8 and any(
            sum(matches[start : start + 13]) >= min(len(item), 11)
            for start in range(len(item))
        ):
            return True
    return False


@pytest.mark.parametrize(
    ("filter_bits", "broadcast_bytes"),
    [(64, 1 << 20), (1 << 28, 1 << 20), (64, 0)],
    ids=["saturated filter", "roomy filter", "shuffled benchmark"],
)
def test_overlaps_match_brute_force(spark, monkeypatch, filter_bits, broadcast_bytes):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(1)
    items = [
        rng.choices(WORDS, k=size) for size in (3, 7, 8, 9, 11, 12, 13, 14, 20, 30)
    ]

    def make_noisy_excerpt() -> list[str]:
        excerpt = rng.choice(items)[rng.choice([0, 0, 3]) :]
        edited = [word if rng.random() > 0.12 else "other" for word in excerpt]
        return (
            rng.choices(WORDS, k=rng.choice([0, 9]))
            + edited
            + rng.choices(WORDS, k=rng.choice([0, 9]))
        )

    texts = [make_noisy_excerpt() for _ in range(400)]
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if reference_overlaps(text, item)
    }
    docs = documents(spark, list(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    assert (
        set(
            collect_sorted(
                find_overlaps(docs, benchmark_df).select("doc_id", "item_id")
            )
        )
        == expected
    )
    assert collect_by_id(drop_contaminated(docs, benchmark_df), "text").keys() == set(
        range(400)
    ) - {d for d, _ in expected}
    assert 100 < len(expected) < 300


def test_drop_contaminated_searches_shared_item_text_only_once(spark, monkeypatch):
    instruction = [f"i{number}" for number in range(40)]
    docs = documents(spark, [" ".join(instruction[:20]), "clean"])
    hits = []
    original_verified_hits = decontamination._verified_hits
    monkeypatch.setattr(
        decontamination,
        "_verified_hits",
        lambda *args: hits.append(original_verified_hits(*args)) or hits[-1],
    )
    for n_items in (1, 500):
        benchmark_df = benchmark(
            spark,
            [
                (item_id, " ".join([*instruction, f"q{item_id}"]))
                for item_id in range(n_items)
            ],
        )
        assert collect_by_id(drop_contaminated(docs, benchmark_df), "text") == {
            1: "clean"
        }
    assert hits[0].count() == hits[1].count()


def test_drops_id_with_both_clean_and_contaminated_rows(spark):
    item = " ".join(WORDS)
    docs = create_local_df(
        spark,
        [(1, item), (1, "z is clean"), (2, "clean")],
        "doc_id bigint, text string",
    )
    assert collect_sorted(drop_contaminated(docs, benchmark(spark, [(1, item)]))) == [
        (2, "clean")
    ]


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in edit else word for i, word in enumerate(WORDS[:13]))
        for edit in edits
    ]
    report = contamination_report(
        documents(spark, texts), benchmark(spark, [(1, " ".join(WORDS[:13]))])
    )
    assert collect_by_id(report, "contaminated") == {
        doc_id: len(edit) == 2 for doc_id, edit in enumerate(edits)
    }


def test_finds_overlaps_despite_case_punctuation_and_edge_case_items(spark):
    item = "Éa " + " ".join(WORDS)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E10)))
    items = [(5, item), (4, item), (None, cjk_text), (6, None), (7, "")]
    texts = [
        "Two words: “" + item.upper().replace(" ", ",\xa0\n") + "”.",
        f"前{cjk_text}後",
        None,
    ]
    overlaps = collect_sorted(
        find_overlaps(documents(spark, texts), benchmark(spark, items))
    )
    assert overlaps == [(0, 4, 21, 2, 22), (1, None, 16, 1, 16)]


def test_empty_benchmark_flags_no_documents(spark):
    report = contamination_report(
        documents(spark, [" ".join(WORDS)]), benchmark(spark, [])
    )
    assert collect_sorted(report) == [(0, False, 0, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("#######",))


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample):
    def read_normalised_texts(table: str) -> dict:
        texts = collect_by_id(spark.read.parquet(f"{sample}/{table}.parquet"), "text")
        return {
            key: " ".join(re.findall(r"[^\W_]+", text.lower()))
            for key, text in texts.items()
        }

    items = read_normalised_texts("benchmark").values()
    expected = {
        doc_id: sum(item in text for item in items)
        for doc_id, text in read_normalised_texts("documents").items()
    }
    assert (
        collect_by_id(jobs.benchmark_contamination(spark, sample), "n_items")
        == expected
    )
    assert any(expected.values())
