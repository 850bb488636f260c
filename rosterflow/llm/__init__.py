"""Operators for preparing LLM training data.

Most take *documents*: a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless noted otherwise:

- null text is treated as an empty string, and text is never truncated;
- each row is a separate document, including duplicate rows and rows with a null ``doc_id``;
- extra columns are ignored regardless of name, and filtering operators pass them through;
- empty input produces an empty result with the same output schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its in-flight tasks.
"""
