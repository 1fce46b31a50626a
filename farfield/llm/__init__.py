"""Operators that prepare a text corpus for training a language model.

The input schema must include ``doc_id bigint, text string``. All operators follow these rules:

* Null text is treated as empty. Text is never truncated.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect results, regardless of their names.
* Row-wise operators and sharding process every row, including rows with a null or duplicate
  ``doc_id``. Cross-document operators first apply
  :func:`farfield.llm.corpus.deduplicate_documents`.
* Most operators scan their input several times, so the input must be deterministic.
"""
