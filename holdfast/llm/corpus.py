"""Corpus table schemas and shared helpers for normalizing, deduplicating and editing documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<base_path>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id`, keeping the row whose text sorts last. All rows with a null ID are kept.

    The duplicate check reads only the IDs, so the text is not shuffled when they are already unique.
    """
    if not docs.selectExpr("count(doc_id) > count(DISTINCT doc_id)").first()[0]:
        return docs
    grouped = _pack_columns(docs).filter("doc_id IS NOT NULL").groupBy("doc_id")
    deduplicated = grouped.agg(
        F.max_by("row", F.struct("row.text")).alias("row")
    ).select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with non-null `doc_id` and `text`."""
    return deduplicate_by_id(select_id_and_text(docs).filter("doc_id IS NOT NULL"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id`, preserving all columns of `docs`."""
    return (
        _pack_columns(docs)
        .join(excluded.select("doc_id"), "doc_id", "left_anti")
        .select("row.*")
    )


def apply_text_edits(docs: DataFrame, edits: DataFrame, edit_expr: str) -> DataFrame:
    """Replace each text with the SQL expression `edit_expr`, which can reference `text` and the columns of `edits`.

    Documents with null text or no matching row in `edits` are unchanged.
    """
    joined = _pack_columns(docs).join(
        edits.withColumn("listed", F.lit(True)), "doc_id", "left"
    )
    text = F.expr(f"if(listed AND text IS NOT NULL, {edit_expr}, text)")
    rewritten = joined.withColumn("text", F.col("row.text")).select(
        F.col("row").withField("text", text).alias("row")
    )
    return rewritten.select("row.*")


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a struct to avoid name collisions with an operator's internal columns."""
    return docs.select("doc_id", F.struct("*").alias("row"))
