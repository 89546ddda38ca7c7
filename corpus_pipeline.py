"""Corpus preprocessing pipeline: language filtering, line and near deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
return the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import decontamination, language_id, line_dedup, simhash, tokenization
from holdfast.llm.corpus import read_corpus_table
from holdfast.operators.reshape import use_all_cores
from holdfast.sources.storage import resolve_output_dir


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the document labels and drop texts with no letters or no majority language."""
    return language_id.filter_by_language(
        use_all_cores(docs), language_id.fit_language_identifier(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute `n_chars`."""
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return simhash.drop_near_duplicates(use_all_cores(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the `benchmark` table."""
    return decontamination.drop_contaminated(
        use_all_cores(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify that the token IDs decode to the original text."""
    return tokenization.encode(use_all_cores(docs), verify=True)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet under the shared checkpoint directory."""
    output_dir = resolve_output_dir(spark, None, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
