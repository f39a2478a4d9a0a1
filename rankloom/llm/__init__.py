"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is treated like any other ID, and duplicate rows each get their own result.
- Empty input produces empty output.
- Extra columns may have any name. Operators that report on documents ignore them, and those that return
  documents pass them through, except that an added column overwrites an existing column of the same name.

Intermediate tables are checkpointed under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
