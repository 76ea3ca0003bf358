"""Corpus preparation for language model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame with a string column `text` and, if they compare documents, an integer
column `doc_id`. Null text is always treated as empty, and empty input produces no rows.

Text is never truncated. Processing a document takes roughly 20 times its size in task memory, so
1 GB per core supports documents of up to about 30 MB.
"""
