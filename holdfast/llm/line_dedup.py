"""Cross-document line deduplication using only built-in DataFrame functions.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's dedup key is the line with ASCII
whitespace trimmed and A-Z lowercased. For keys of at least `min_length` code points, the document with the smallest id
containing the key keeps all its occurrences, and the line is removed from every other document.

Finding duplicates does not shuffle any text. 128-bit key hashes are range-partitioned and sorted by document and
position, which puts each hash's earliest occurrence first. The result is one small bitmap per document.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.corpus import (
    select_id_and_text,
    get_document_texts,
    deduplicate_by_id,
    apply_text_edits,
)
from holdfast.llm.skew import salt
from holdfast.sources.storage import checkpoint

MIN_LENGTH = 10

_LINES = r"split(text, '\n', -1)"
_ALL_WORDS = "transform(sequence(0, int(n_lines DIV 64)), word -> coalesce(try_element_at(keep, word), -1L))"
_KEPT_LINES = f"filter({_LINES}, (line, position) -> bit_get(words[shiftright(position, 6)], position % 64) = 1)"

# SQL expression for a document's deduplicated text, given its `text` and its `keep_bitmaps` row. The single-element
# array unpacks the bitmap once, avoiding a map lookup for every line.
KEPT_TEXT = (
    rf"transform(array({_ALL_WORDS}), words -> array_join({_KEPT_LINES}, '\n'))[0]"
)


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return one row per document with `doc_id`, `n_lines`, `n_dropped` and the compressed bitmap `keep`.

    Bit `i % 64` of `keep[i div 64]` is set if line `i` is kept. Words with all bits set are omitted, so the map is
    empty for an unchanged document. Rows are deduplicated by id, and rows with a null id are excluded.
    """
    return _build_keep_bitmaps(get_document_texts(docs), min_length)


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove duplicate lines, preserving all columns. A document with no remaining lines is kept with empty text.

    Rows are deduplicated by id. Rows with a null id and null texts pass through unchanged.
    """
    docs = deduplicate_by_id(docs)
    bitmaps = _build_keep_bitmaps(
        select_id_and_text(docs).filter("doc_id IS NOT NULL"), min_length
    )
    return apply_text_edits(docs, bitmaps.filter("n_dropped > 0"), KEPT_TEXT)


def _build_keep_bitmaps(texts: DataFrame, min_length: int) -> DataFrame:
    # Checkpoint because range partitioning reads its input twice, first to sample the range boundaries.
    lines = checkpoint(_hash_lines(texts, min_length))
    bitmap_words = (
        _find_duplicate_lines(
            lines.filter("counts").select("high", "low", "doc_id", "position")
        )
        .groupBy("doc_id", F.shiftright("position", 6).alias("word"))
        .agg(
            F.expr("~bit_or(shiftleft(1L, position % 64)) AS bits"),
            F.count("*").alias("n"),
        )
    )
    bitmaps = bitmap_words.groupBy("doc_id").agg(
        F.sum("n").alias("n_dropped"),
        F.expr(
            "map_from_entries(sort_array(collect_list(struct(word, bits)))) AS keep"
        ),
    )
    line_counts = lines.filter("position = 0").select("doc_id", "n_lines")
    return line_counts.join(bitmaps, "doc_id", "left").selectExpr(
        "doc_id",
        "n_lines",
        "coalesce(n_dropped, 0L) AS n_dropped",
        "coalesce(keep, map()) AS keep",
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Hash the normalized lines that meet `min_length`, flagging them in the `counts` column.

    First lines are always included so that every document has at least one row.
    """
    # lower() is much faster than translate() but also changes letters outside A-Z, so use it only on ASCII lines.
    lowercase_expr = f"""if(octet_length(line) = length(line), lower(line),
                    translate(line, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"""
    return (
        texts.selectExpr("doc_id", f"{_LINES} AS lines")
        .withColumn("n_lines", F.size("lines").cast("bigint"))
        .selectExpr("doc_id", "n_lines", "posexplode(lines) AS (position, line)")
        .withColumn("line", F.btrim("line", F.lit(string.whitespace)))
        .withColumns(
            {"counts": F.length("line") >= min_length, "line": F.expr(lowercase_expr)}
        )
        .filter("counts OR position = 0")
        .selectExpr(
            "doc_id",
            "n_lines",
            "position",
            "counts",
            "xxhash64(line) AS high",
            "xxhash64(1, line) AS low",
        )
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose hash also occurs in a document with a smaller id.

    A line may occur in most documents, so the first pass salts each hash (the `lane` column) to avoid skew. Only the
    first document in each salt bucket moves to the global bucket, -1; known duplicates stay in their salt buckets.
    """
    salted_pass = _flag_later_occurrences(
        lines.withColumn("lane", salt(lines.sparkSession, "doc_id"))
    )
    global_pass = _flag_later_occurrences(
        salted_pass.withColumn("lane", F.expr("if(later, lane, -1)"))
    )
    return global_pass.filter("later OR lane >= 0")


def _flag_later_occurrences(lines: DataFrame) -> DataFrame:
    keys = ("high", "low", "lane")
    sort_cols = ("doc_id", "position")
    window = (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sorted_lines = lines.repartitionByRange(*keys).sortWithinPartitions(
        *keys, *sort_cols
    )
    return sorted_lines.withColumn(
        "later", F.col("doc_id") > F.first("doc_id").over(window)
    )
