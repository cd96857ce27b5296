"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- The output has one row per input row, including duplicates. Empty input produces empty output.
- Extra columns pass through, including nulls. A result column overwrites an input column of the same name.
- Null text is treated as an empty string. A null ID is valid and sorts first.
- A word is a sequence of characters other than ASCII whitespace.
- Documents are not chunked. Each text, plus a few numeric values per word, must fit in a task's memory.

Nothing else in the library depends on this package.
"""
