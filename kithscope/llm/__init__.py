"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and search.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Some also read
``lang`` or ``source``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, so duplicate rows are preserved and empty input produces empty output;
- extra columns are never read, and are overwritten if they share a name with an output column.

Nothing else in the library imports this package.
"""
