"""Operators that turn a corpus of documents into training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the shared tables with production settings.
"""
