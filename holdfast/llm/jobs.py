"""Jobs that run each operator with its production settings on a full table or a folder of archives."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import (
    arc_to_warc,
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    line_dedup,
    sharding,
    simhash,
    substring_dedup,
    tokenization,
)
from holdfast.llm.corpus import get_document_texts, read_corpus_table
from holdfast.operators.reshape import use_all_cores
from holdfast.sources.storage import resolve_output_dir

__all__ = [
    "converted_archives",
    "repeated_lines",
    "near_duplicate_groups",
    "exact_duplicate_groups",
    "shard_assignment",
    "repeated_substrings",
    "benchmark_contamination",
    "page_texts",
    "document_tokens",
    "document_languages",
]

N_SHARDS = 16
# Selects the third of the documents held out from training to evaluate the language identifier.
HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def converted_archives(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert a folder of ARC files to WARC files in `<output>/warc` and return a per-file report."""
    return arc_to_warc.convert_arc(
        spark, folder, f"{resolve_output_dir(spark, output, 'converted_archives')}/warc"
    )


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate lines across documents and return each one's line counts and the SHA-256 of its remaining text."""
    docs = _read_documents(spark, tables)
    joined = get_document_texts(docs).join(line_dedup.keep_bitmaps(docs), "doc_id")
    return joined.selectExpr(
        "doc_id",
        "n_lines",
        "n_dropped",
        f"sha2({line_dedup.KEPT_TEXT}, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(use_all_cores(_read_documents(spark, tables)))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    return exact_dedup.exact_duplicates(_read_documents(spark, tables))


def shard_assignment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size. `slot` is a document's position within its shard.

    The slot map is persisted under `output`. Later runs with the same `output` update it incrementally.
    """
    slot_map_dir = f"{resolve_output_dir(spark, output, 'shard_assignment')}/slot_map"
    return sharding.assign_shards(
        _read_documents(spark, tables), N_SHARDS, slot_map_dir
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def repeated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and return per-document counts and the remaining bytes' SHA-256."""
    deduplicated = substring_dedup.remove_repeats(
        use_all_cores(_read_documents(spark, tables))
    )
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256"
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, the matched item count and the longest overlap in tokens."""
    benchmark = read_corpus_table(spark, tables, "benchmark")
    return decontamination.contamination_report(
        use_all_cores(_read_documents(spark, tables)), benchmark
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return html_extraction.extract_main_text(
        use_all_cores(read_corpus_table(spark, tables, "pages"))
    )


def document_tokens(
    spark: SparkSession, tables: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return tokenization.encode(
        use_all_cores(_read_documents(spark, tables)), model_file, verify=True
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents, predict on all, and flag the held-out rows."""
    docs = _read_documents(spark, tables)
    model = language_id.fit_language_identifier(docs.filter(f"NOT ({HELD_OUT})"))
    predictions = language_id.identify_languages(use_all_cores(docs), model)
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_corpus_table(spark, tables, "documents")
