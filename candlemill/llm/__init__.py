"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

A document table has ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- It returns one row per input row. Empty input gives an empty result with the usual output schema.
- Null text is treated as an empty string. Texts are never truncated.
- It reads no other columns, so extra input columns cannot cause name collisions.
- Documents are ordered by id, nulls last, with a hash of the text as the tiebreaker.
- Rows with the same id and text are treated as one document and all receive the same result.
"""
