"""Tests for Grace hash deduplication, both in memory and when spilling to disk."""

import hashlib
from array import array
from contextlib import closing
from random import Random

import pytest

from holdfast.llm import exact_dedup
from tests.llm.corpora import collect_by_id, documents, random_text


@pytest.mark.parametrize("memory_bytes", [2000, exact_dedup.MEMORY_BYTES])
def test_keeps_max_id_per_text(spark, memory_bytes):
    rng = Random(1)
    text_pool = [random_text(rng, 20) for _ in range(150)] + [
        "",
        None,
        "a",
        "A",
        "a ",
        "x" * 100_000,
    ]
    texts = rng.choices(text_pool, k=400) + ["hot"] * 200
    expected = {}
    for doc_id, text in enumerate(texts):
        matching_ids = [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        expected[doc_id] = (
            matching_ids[-1],
            len(matching_ids),
            doc_id == matching_ids[-1],
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
    result = exact_dedup.exact_duplicates(documents(spark, texts), memory_bytes)
    assert (
        collect_by_id(result, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_recursively_partitions_oversized_buckets_and_cleans_up_spill_files(tmp_path):
    depths = set()
    with closing(
        exact_dedup.GraceHash(tmp_path.as_uri(), memory_bytes=1000)
    ) as grace_hash:
        for doc_id in range(3000):
            grace_hash.add(b"%d" % (doc_id % 1000), array("q", [doc_id]))
        ids_by_text = {}
        for text, doc_ids in grace_hash.groups():
            ids_by_text[int(text)] = sorted(doc_ids)
            depths.add(len(list(tmp_path.iterdir())))
    assert ids_by_text == {
        doc_id: [doc_id, doc_id + 1000, doc_id + 2000] for doc_id in range(1000)
    }
    assert max(depths) >= 3 and not list(tmp_path.iterdir())


def test_hash_collisions_do_not_merge_distinct_texts(tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "xxh3_64_intdigest", lambda text, seed: 7)
    grace_hash = exact_dedup.GraceHash(tmp_path.as_uri(), memory_bytes=1 << 20)
    for doc_id in range(100):
        grace_hash.add(b"%d" % (doc_id % 50), array("q", [doc_id]))
    assert sorted(list(doc_ids) for _, doc_ids in grace_hash.groups()) == [
        [doc_id, doc_id + 50] for doc_id in range(50)
    ]
