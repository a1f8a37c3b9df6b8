"""Operators that prepare text and embeddings for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables with production settings.  Text columns may hold nulls (read
as empty), empty texts and very long texts.  White space is the six ASCII
characters ``[\\x20\\x09-\\x0D]`` unless a module says otherwise.  A document
is named by its id: rows that repeat both an id and its text are one document
and share every decision.
"""
