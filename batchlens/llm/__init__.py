"""Operators that turn a corpus into training data for language models.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- each row is a separate document, even if its ``doc_id`` is null or the row is a duplicate;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
