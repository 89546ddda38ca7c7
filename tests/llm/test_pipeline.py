"""End-to-end pipeline tests on a corpus that exercises every stage."""

from random import Random

import corpus_pipeline
from holdfast.llm import tokenization
from holdfast.llm.corpus import SCHEMAS
from holdfast.sources.tables import create_local_df
from tests.llm.corpora import SYLLABLES, collect_by_id, random_text


def run(spark, data_dir, rows, benchmark_items):
    create_local_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(
        spark, enumerate(benchmark_items), SCHEMAS["benchmark"]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean_docs = [
        (f"{random_text(rng, 200, lang)}\n{random_text(rng, 9, lang)}", lang)
        for lang in list(SYLLABLES) * 4
    ]
    benchmark_item = random_text(rng, 25)
    unique_text = random_text(rng, 50)
    dirty_docs = [
        ("404 ... 500", None),
        (None, "aa"),
        (" ".join(random_text(rng, 60, lang) for lang in SYLLABLES), None),
        (clean_docs[0][0].replace(" ", "  "), "aa"),
        (f"{random_text(rng, 30)} {benchmark_item} {random_text(rng, 30)}", "aa"),
        (f"{clean_docs[3][0].splitlines()[1]}\n{unique_text}", "aa"),
    ]
    rows = [
        (doc_id, text, lang, "made up", None)
        for doc_id, (text, lang) in enumerate(clean_docs + dirty_docs)
    ]
    result_df = run(spark, tmp_path, rows, [benchmark_item])
    expected = {doc_id: text for doc_id, (text, _) in enumerate(clean_docs)} | {
        len(rows) - 1: unique_text
    }
    assert collect_by_id(tokenization.decode(result_df), "text") == expected
    assert set(collect_by_id(result_df, "round_trip").values()) == {True}


def test_handles_empty_corpus(spark, tmp_path):
    result_df = run(spark, tmp_path, [], [])
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "token_ids", "n_tokens", "round_trip"],
        [],
    )
