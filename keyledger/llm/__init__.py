"""Operators that turn a crawled corpus into language-model training data.

Each module holds one operator; ``queries`` applies them to whole tables.
Nothing outside this subpackage imports it.
"""
