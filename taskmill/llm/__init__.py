"""Operators that turn a document corpus into language-model training data.

Each module holds one operator with its own general interface; ``reports``
applies the operators to the tables of a folder and returns one row per
document, piece or conversation.
"""
