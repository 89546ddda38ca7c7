"""Text corpus preparation for language-model training: convert, extract, filter, deduplicate, tokenise and shard.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Any other columns are ignored by
reports and preserved by filters. Null text is treated as empty, and empty input produces an empty result.

Operators that compare documents identify them by `doc_id`, so two more rules apply:

- Rows with the same id are treated as one document. If their texts differ, the maximum text value is used.
- Rows with a null id are not compared. Reports omit them and filters pass them through unchanged.
"""
