"""Operators that turn a web crawl into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators follow these rules:

* Null text is treated as empty, and text is never truncated.
* Added columns overwrite input columns of the same name. All other columns are preserved.
* Duplicate rows each get an identical result, unless the operator's purpose is to deduplicate.
* Empty input produces an empty result with the usual schema.
"""
