"""Operators that turn raw web documents into language-model training data.

Each module holds one operator with its general interface and the job that
applies it to the ``documents``, ``benchmark``, ``labels`` or ``pages`` tables
of a location. The warehouse never imports this package.
"""
