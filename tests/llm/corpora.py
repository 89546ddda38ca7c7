"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.tables import create_local_df

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at".split(),
    "bb": "é ou ai en le è eau eux tre ment oi".split(),
    "cc": "sch ung ei ü ge ver keit ch ä st zu".split(),
}


def random_text(rng: Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: list | dict, n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using the dict keys or list indices as `doc_id`."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect one column, or a tuple of several, into a dict keyed by the first column of `df`, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
