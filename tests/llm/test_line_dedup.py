"""Tests for line deduplication against a sequential reference implementation."""

import re
from random import Random

from pyspark.sql import functions as F

from holdfast.llm import jobs, line_dedup
from tests.helpers import get_physical_plan, session_settings
from tests.llm.corpora import collect_by_id, documents, random_text


def reference_deduplicate(texts: dict) -> dict:
    first_doc_ids, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        keyed_lines = [
            (line, line.encode().strip().lower().decode()) for line in text.split("\n")
        ]
        lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        deduplicated[doc_id] = "\n".join(lines)
    return deduplicated


def test_keeps_duplicate_line_only_in_first_document(spark):
    rng = Random(1)
    line_pool = [random_text(rng, rng.randint(1, 4)) for _ in range(300)] + [
        "",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "😀" * 9,
    ]
    formatters = [
        str,
        str.upper,
        lambda line: f" \t{line}\x0b\r",
        lambda line: f"\xa0{line}",
    ]
    texts = {
        doc_id: "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.choice([1, 5, 150]))
        )
        for doc_id in rng.sample(range(-50, 1 << 40), 40)
    }
    assert collect_by_id(
        line_dedup.drop_repeated_lines(documents(spark, texts)), "text"
    ) == reference_deduplicate(texts)


def test_stores_only_bitmap_words_with_dropped_lines(spark):
    shared_line = "a line that two documents have"
    texts = [f"{shared_line}\n{shared_line}", "\n" * 127 + shared_line + "\nend", None]
    actual = collect_by_id(
        line_dedup.keep_bitmaps(documents(spark, texts)), "n_lines", "n_dropped", "keep"
    )
    assert actual == {0: (2, 0, {}), 1: (129, 1, {1: (1 << 63) - 1}), 2: (1, 0, {})}


def test_deduplicates_document_with_many_lines(spark):
    texts = ["a repeated line", "a repeated line\nshort\n" * 150_000]
    assert (
        collect_by_id(line_dedup.drop_repeated_lines(documents(spark, texts)), "text")[
            1
        ]
        == "short\n" * 150_000
    )


def test_hot_key_does_not_skew_partitions(spark):
    lines_df = spark.range(20_000).selectExpr(
        "7L AS high", "7L AS low", "id AS doc_id", "0 AS position"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        duplicates_df = line_dedup._find_duplicate_lines(lines_df)
        partition_sizes = [
            size
            for _, size in duplicates_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 19_999 and max(partition_sizes) < 6000


def test_job_uses_no_python_udfs(spark, sample, monkeypatch):
    monkeypatch.setattr(line_dedup, "checkpoint", lambda df: df)
    plan = get_physical_plan(jobs.repeated_lines(spark, sample))
    assert "rangepartitioning" in plan and not re.search("Python|Arrow|Pandas", plan)
