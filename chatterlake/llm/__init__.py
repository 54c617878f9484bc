"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators follow these conventions:

- Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as an empty string.
- Each input row produces one output row. Empty input produces an empty result with the usual schema.
- Other columns pass through, unless an output column of the same name overwrites them.
- Ids may be null or duplicated. Documents are ordered by id (nulls last), then by text hash. Rows with the
  same id and text are treated as one document and all receive the same result.
- Texts are not chunked. A task needs enough memory for a few megabytes of text, or for its longest text.
"""
