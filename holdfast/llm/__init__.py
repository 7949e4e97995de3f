"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and output.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Nothing else in the library depends on them.

All operators process full texts of any length and return no rows for empty input. Extra input columns never collide
with temporary columns: they are passed through or dropped, and are overwritten if an output column has the same name.
"""
