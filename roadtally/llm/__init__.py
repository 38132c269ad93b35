"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- It returns every input row, including duplicates, with its result columns added. An input column
  with the same name as a result column is overwritten, and all others pass through.
- A null text is treated as empty, and a null ``doc_id`` is treated as a regular id.
- An empty input produces an empty output.
- Texts are processed whole. A task must fit its longest text in memory, but not its entire partition.
"""
