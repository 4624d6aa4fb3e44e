"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with ``doc_id`` (long) and ``text`` (string) columns. Unless documented
otherwise, null text is treated as empty, texts are processed in full regardless of length, and
empty input produces an empty result. Other columns pass through unchanged, except that an output
column overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""
