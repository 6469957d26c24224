"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

* null text is treated as empty, and text is never truncated;
* other columns are ignored regardless of their names, and filters pass them through unchanged;
* empty input produces an empty result with the usual schema;
* operators that evaluate each text independently return one row per input row, even for null or
  duplicate ids;
* operators that compare documents with each other first apply
  :func:`footfall.llm.corpus.deduplicate_by_id`, and break ties by the smaller ``doc_id``.
"""
