"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Texts are split into words on ASCII whitespace, with A-Z lowercased. Every shingle of `shingle_words` words, including
repeats, is hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes. A text with
fewer words forms a single shingle. A null or blank text has fingerprint zero and is matched like any other.
"""

from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from holdfast.functions.sql import array
from holdfast.llm.arrays import arrow_schema, rows_to_batches, batches_to_rows
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import get_document_texts, exclude_documents
from holdfast.llm.skew import salted_join
from holdfast.operators.reshape import union_all
from holdfast.sources.storage import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 256

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, signed `fingerprint` and `component_id`, the smallest id in its component.

    Documents are connected, transitively, if their fingerprints are within Hamming distance `max_distance`. Identical
    fingerprints are searched only once. Rows are deduplicated by id, and rows with a null id are excluded.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(find_near_duplicate_pairs(nodes, max_distance))
    labels = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "nvl(component, node) AS component_id"
    )
    return salted_join(fingerprints, labels, ["fingerprint"], by="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest id in each component and all rows with a null id."""
    return exclude_documents(
        docs,
        near_duplicates(docs, shingle_words, max_distance).filter(
            "doc_id != component_id"
        ),
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the `doc_id` and SimHash `fingerprint` of each document."""
    schema = arrow_schema(_FINGERPRINT_SCHEMA)

    def hash_batches(batches):
        return rows_to_batches(
            (
                (doc_id, _compute_simhash(text, shingle_words))
                for doc_id, text in batches_to_rows(batches)
            ),
            schema,
        )

    return (
        get_document_texts(docs)
        .selectExpr("doc_id", "binary(text) AS text")
        .mapInArrow(hash_batches, _FINGERPRINT_SCHEMA)
    )


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return all `node` pairs `a` < `b` whose distinct `fingerprint`s are within `max_distance` bits. Pairs may repeat.

    The bits are split into `max_distance + 2` blocks. Matching fingerprints agree on at least two blocks, so they share
    the bucket keyed on those two. A bucket larger than `bucket_size` is not self-joined; its remaining bits are split
    again in the same way. This misses no pairs, and terminates because fewer remaining bits allow fewer distinct
    fingerprints.
    """
    bucket_keys = ["mask", "bits"]
    size_limit = max(bucket_size, 2 ** (max_distance + 1))
    pending, masks, pairs = (
        nodes.selectExpr("node", "fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        mask_entries = ", ".join(
            f"{mask}L, {array(f'{m}L' for m in _refine_mask(mask, max_distance))}"
            for mask in masks
        )
        keyed = pending.selectExpr(
            "node", "fingerprint", f"explode(map({mask_entries})[mask]) AS mask"
        )
        # Deduplicate because different masks can produce the same refined mask.
        keyed = (keyed.distinct() if len(masks) > 1 else keyed).withColumn(
            "bits", F.expr("fingerprint & mask")
        )
        bucket_counts = (
            keyed.groupBy(bucket_keys)
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        candidates = checkpoint(
            salted_join(keyed, bucket_counts, bucket_keys, by="node")
        )

        small_buckets = candidates.filter(F.col("size") <= size_limit)
        left = small_buckets.selectExpr(
            *bucket_keys, "node AS a", "fingerprint AS of_a"
        )
        right = small_buckets.selectExpr(
            *bucket_keys, "node AS b", "fingerprint AS of_b"
        )
        pairs.append(
            left.join(right, bucket_keys).filter(
                f"a < b AND bit_count(of_a ^ of_b) <= {max_distance}"
            )
        )

        pending = candidates.filter(F.col("size") > size_limit)
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return union_all(pairs).select("a", "b")


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unset bits of `mask` into blocks and return `mask` extended by each pair of blocks, as signed masks."""
    unset = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    n_blocks = max_distance + 2
    blocks = [
        sum(unset[len(unset) * i // n_blocks : len(unset) * (i + 1) // n_blocks])
        for i in range(n_blocks)
    ]
    return [mask | first | second for first, second in combinations(blocks, 2)]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognize ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
