"""Prepare text for training language models: filter, deduplicate, score and pack documents.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its docstring
says otherwise, every operator handles edge cases as follows:

- It returns one row per input row, so an empty table gives an empty result, and duplicate rows
  get identical results.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Where order matters, a null ``doc_id`` sorts last.
- Other columns pass through unchanged, including nulls. An input column with the same name as an
  output column is overwritten.
"""
