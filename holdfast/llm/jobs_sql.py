"""DuckDB reference queries for the corpus jobs. The tests compare each job's output with its query's result."""

REPEATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_SUBSTRINGS = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, unnest(range(n_bytes - 99)) AS start,
           unnest([bytes[i + 1:i + 100] FOR i IN range(n_bytes - 99)]) AS key
    FROM texts),
repeats AS (SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY key ORDER BY doc_id, start) > 1),
steps AS (SELECT *, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS reached FROM repeats),
gaps AS (
    SELECT doc_id, max(start) + 100 AS tail,
           list([coalesce(reached, 0), start] ORDER BY start) FILTER (start > coalesce(reached, -1)) AS before
    FROM steps GROUP BY doc_id),
cut AS (
    SELECT doc_id, n_bytes, coalesce(len(before), 0) AS n_spans,
           unhex(array_to_string([hex(bytes[gap[1] + 1:gap[2]])
                                  FOR gap IN list_append(before, [coalesce(tail, 0), n_bytes])], '')) AS kept
    FROM texts LEFT JOIN gaps USING (doc_id))
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM cut
"""
