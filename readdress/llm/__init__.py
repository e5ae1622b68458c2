"""Prepare a text corpus for training: scan, score, deduplicate, decontaminate and mix it.

Conversations and embeddings have dedicated operators; see ``conversations`` and ``whitening``.
All other operators take a table with ``doc_id`` and ``text`` and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes become U+FFFD. Text is never truncated.
- Rows with a null ``doc_id`` are dropped, because results could not reference them.
- Every other row gets its own result, even if the row or its id is duplicated.
- Other columns are ignored unless specified in an argument, so their names cannot collide.
- Empty input returns an empty result with the usual schema.
"""
