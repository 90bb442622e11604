"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder. All of them take documents as rows with
``doc_id`` and ``text`` and treat a null text as an empty one.
"""
