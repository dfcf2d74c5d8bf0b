"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own general interface. ``queries`` applies them, with
production parameters, to the tables ``documents``, ``embeddings`` and ``pages`` of a folder.
Nothing outside this subpackage imports it.
"""
