"""Text preprocessing for LLM training: filtering, scoring, deduplication, anonymization and tokenization.

Operators take *documents*, a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- null text is treated as empty, and text of any length is processed without truncation;
- a document is identified by the composite key (``doc_id``, ``text``), so ids may be null or non-unique, and
  duplicate rows get identical results;
- other columns are ignored regardless of their names, and filters pass them through unchanged;
- empty input produces empty output.
"""
