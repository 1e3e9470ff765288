"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Its operators read ``doc_id`` and ``text`` and
handle edge cases consistently:

* A null text has no words, the same as an empty string. Long texts are never truncated.
* A document is identified by its ``doc_id`` and ``text``. A repeated row is a redelivery of the
  same document, not a separate duplicate document. A null ``doc_id`` is a valid id and sorts first.
* An empty input produces an empty result with the usual schema.
* Extra columns never cause name conflicts. Operators that return documents pass them through,
  overwriting only those that share a name with a column the operator adds.
"""
