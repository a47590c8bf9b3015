"""Prepare a text corpus for training language models: filter, deduplicate, mix and pack it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text``, and share these conventions:

- Null text is treated as empty. Each text is processed whole by a single task, using up to 100
  times its size in working memory, so texts larger than a few megabytes need large executors.
- A word is a run of characters other than ASCII whitespace. Positions are zero-based code point
  offsets, and a span's ``end`` is exclusive.
- Functions named ``with_...`` return each input row once, including duplicate rows and null ids.
  They preserve all input columns, but overwrite any that share a name with an output column.
- An empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
