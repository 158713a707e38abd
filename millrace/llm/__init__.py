"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- Rows with a null ID, or with the same ID but different text, are treated as separate documents.
- Duplicate rows get the same result.
- An empty DataFrame produces an empty result.
- Other columns pass through unchanged, except that one named like an output column is overwritten.

Nothing else in the library depends on this package.
"""
