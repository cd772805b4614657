"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them
to the ``documents``, ``benchmark``, ``labels`` and ``conversations`` tables.
Nothing outside this package imports it.
"""
