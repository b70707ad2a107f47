"""Operators that turn raw text into a training corpus for language models.

They take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Reports ignore
all other columns and filters pass them through unchanged, whatever their names. Task memory is
assumed to be tens of times the size of one document; no group of documents is assumed to fit in it.
"""
