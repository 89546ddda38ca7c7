"""Check SimHash fingerprints, pigeonhole search and connected components against brute-force references."""

import re
from itertools import combinations, pairwise
from random import Random

import pytest
from xxhash import xxh64_intdigest

from holdfast.llm import jobs, simhash
from holdfast.llm.components import connected_components
from holdfast.sources.tables import create_local_df
from tests.helpers import collect_sorted
from tests.llm.corpora import collect_by_id, documents, random_text


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\x0bTWO",
        "É É\xa0É a",
        "a b c d",
        "x y z " * 9,
        random_text(Random(1), 70_000),
    ]
    actual = collect_by_id(
        simhash.compute_fingerprints(documents(spark, texts)), "fingerprint"
    )
    assert [actual[doc_id] % (1 << 64) for doc_id in range(len(texts))] == list(
        map(fingerprint_by_hand, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(2, 256), (2, 8), (3, 100), (0, 256)]
)
def test_blocking_finds_all_near_duplicate_pairs_in_dense_cluster(
    spark, max_distance, bucket_size
):
    rng = Random(2)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(300)
    }
    fingerprints = sorted(
        cluster
        | {centre ^ low_bits for low_bits in range(64)}
        | {rng.getrandbits(64) for _ in range(50)}
    )
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in enumerate(fingerprints)
    ]
    nodes_df = create_local_df(spark, signed_rows, "node bigint, fingerprint bigint")
    pairs = combinations(range(len(fingerprints)), 2)
    expected = {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }
    assert (
        set(
            collect_sorted(
                simhash.find_near_duplicate_pairs(nodes_df, max_distance, bucket_size)
            )
        )
        == expected
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(3).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 1000)),
        (2000, 2000),
    ]
    labels = reference_components({node for edge in edges for node in edge}, edges)
    actual = collect_by_id(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        "component",
    )
    assert actual == {node: label for node, label in labels.items() if node != label}


def test_job_matches_all_pairs_comparison(spark, sample):
    texts = collect_by_id(spark.read.parquet(f"{sample}/documents.parquet"), "text")
    fingerprints = {doc_id: fingerprint_by_hand(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    labels = reference_components(fingerprints, edges)
    actual = collect_by_id(
        jobs.near_duplicate_groups(spark, sample), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{value:016x}", labels[doc_id])
        for doc_id, value in fingerprints.items()
    }


def test_groups_near_duplicates_transitively(spark):
    rng = Random(4)
    words = random_text(rng, 30_000).split()
    texts = [" ".join(words[10 * step :]) for step in range(60)] + [
        random_text(rng, 500)
    ]
    actual = collect_by_id(
        simhash.near_duplicates(documents(spark, texts)), "fingerprint", "component_id"
    )
    fingerprints = {doc_id: value % (1 << 64) for doc_id, (value, _) in actual.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert {
        doc_id: component for doc_id, (_, component) in actual.items()
    } == reference_components(fingerprints, edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component]).bit_count() > 2
        for doc_id, (_, component) in actual.items()
    )
