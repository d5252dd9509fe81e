"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents with at least ``doc_id`` and
``text`` and works on whole texts of any length. Other columns are ignored by
the operators that report on documents and carried along by those that return
cleaned documents. A NULL text has no words and no lines.
"""
