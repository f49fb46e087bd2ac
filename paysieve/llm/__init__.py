"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
null text is treated as empty, each input row produces one output row (including duplicates and rows with a null
``doc_id``), extra columns are ignored regardless of name, and empty input produces empty output. Invalid UTF-8 bytes
are treated as U+FFFD.

The rest of the library does not depend on this package.
"""
