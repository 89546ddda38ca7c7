"""Operator and pipeline stage tests for nulls, empty and long texts, duplicates, column collisions and empty tables."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    sharding,
    simhash,
    substring_dedup,
    tokenization,
)
from holdfast.llm.corpus import SCHEMAS
from holdfast.llm.language_id import fit_language_identifier, identify_languages
from holdfast.sources.tables import create_local_df
from tests.llm.corpora import collect_by_id, random_text

_random = Random(1)
SHARED, ITEM, OWN, LONG = (
    random_text(_random, n_words) for n_words in (40, 20, 40, 150_000)
)
# Document 1 is a duplicated row, document 2 has the same text, and id 6 has two rows with different texts.
TEXTS = [
    (1, SHARED),
    (1, SHARED),
    (2, SHARED),
    (3, None),
    (4, ""),
    (5, LONG),
    (6, "a"),
    (6, f"z{OWN}"),
    (7, ITEM),
]
ROWS = [
    (doc_id, text, "aa" if doc_id != 2 else None, None, None)
    for doc_id, text in [*TEXTS, (None, SHARED)]
]
CONFLICTING_COLUMNS = "row listed keep position line lines fingerprint component_id leader kept shard size found score id _salt"


@pytest.fixture(scope="module")
def docs(spark):
    return create_local_df(spark, ROWS, SCHEMAS["documents"]).withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS.split()}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    create_local_df(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def contamination(docs):
    return decontamination.contamination_report(
        docs, create_local_df(docs.sparkSession, [(1, ITEM)], SCHEMAS["benchmark"])
    )


@pytest.mark.parametrize(
    ("report", "column", "values"),
    [
        (line_dedup.keep_bitmaps, "n_dropped", [0, 1, 0, 0, 0, 0, 0]),
        (simhash.near_duplicates, "component_id", [1, 1, 3, 3, 5, 6, 7]),
        (exact_dedup.exact_duplicates, "keep_id", [2, 2, 4, 4, 5, 6, 7]),
        (
            substring_dedup.remove_repeats,
            "kept",
            [t.encode() for t in (SHARED, "", "", "", LONG, f"z{OWN}", ITEM)],
        ),
        (contamination, "longest_overlap", [0, 0, 0, 0, 0, 0, 20]),
    ],
)
def test_dedup_and_contamination_reports_return_one_row_per_id(
    docs, report, column, values
):
    assert collect_by_id(report(docs), column) == dict(enumerate(values, start=1))
    assert report(docs.limit(0)).collect() == []


def test_row_wise_reports_return_one_row_per_input_row(docs, tmp_path):
    model = fit_language_identifier(docs, steps=1)
    for report in (
        tokenization.encode,
        lambda df: identify_languages(df, model),
        lambda df: sharding.assign_shards(df, 3, str(tmp_path)),
    ):
        assert Counter(row.doc_id for row in report(docs).collect()) == Counter(
            row[0] for row in ROWS
        )
        assert report(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.keep_identified_languages, [1, 1, 2, 5, 6, 6, 7, None]),
        (corpus_pipeline.drop_repeated_lines, [1, 2, 3, 4, 5, 6, 7, None]),
        (corpus_pipeline.drop_near_duplicates, [1, 1, 3, 5, 6, 6, 7, None]),
        (corpus_pipeline.drop_contaminated, [1, 1, 2, 3, 4, 5, 6, 6, None]),
        (
            lambda spark, docs, folder: exact_dedup.drop_exact_duplicates(docs),
            [2, 4, 5, 6, 7, None],
        ),
    ],
)
def test_filters_preserve_all_columns_and_null_id_rows(
    spark, docs, folder, stage, kept_ids
):
    result = stage(spark, docs, folder)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and Counter(
        row.doc_id for row in rows
    ) == Counter(kept_ids)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS.split()} == {
        "own"
    }
    assert [row.text for row in rows if row.doc_id is None] == [SHARED]
