"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. In all operators:

- null text is treated as an empty string, and every text is processed in full;
- other columns are never read, so their names cannot collide: reporting operators drop them,
  and operators that filter or transform documents pass them through;
- intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
