"""Operators that prepare a text corpus for language-model training.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. All operators follow these rules:

- Null text is treated as empty, and text is never truncated for performance.
- Where order matters, documents are sorted by `doc_id`, nulls last, with ties broken by a hash of
  the text. Rows with the same id and text are treated as one document and get the same result.
- Other columns pass through, unless overwritten by a result column of the same name.
- Empty input produces an empty result with the usual schema.
- Offsets are zero-based and measured in code points. End offsets are exclusive.
"""
