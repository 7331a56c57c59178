"""Preparation of text corpora for language-model training: filtering, de-duplication, scoring and mixing.

Operators take and return DataFrames; :mod:`quire.llm.jobs` applies them to a folder of tables.
"""
