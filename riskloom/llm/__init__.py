"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id``, ``text`` and, where an operator requires them, ``lang`` and ``source``.
All operators handle edge cases the same way; see each operator's docstring for details:

- Each input row gets its own result, including duplicate rows and rows with a null or duplicate id.
- Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Any that has the same name as an output column is overwritten.

Words, lines and shingles are compared by their 64-bit hashes.
"""
