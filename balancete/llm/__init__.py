"""Corpus preparation for language-model training: deduplication, scoring, mixing, tokenising, sharding.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a root folder.  Nothing outside this subpackage
imports it.
"""
