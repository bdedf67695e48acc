"""Corpus preparation for language-model training: filtering, deduplication, mixing, token output.

Each module holds one operator with its own interface; ``dugout.llm.queries`` applies them to
the tables of a folder. Nothing else in the library imports this subpackage.
"""
