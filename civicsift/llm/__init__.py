"""Operators that prepare a text corpus for training language models.

Each module holds one operator on a ``documents`` table (doc_id, text, ...):
license scans, benchmark decontamination, language-model scores, personal
data, sequence packing, line and document deduplication, compressed token
files, toxicity and quality rules.  ``queries`` applies them to a folder of
tables.  Nothing else in the library depends on this package.
"""
