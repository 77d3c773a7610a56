"""Operators that prepare text for training language models.

Each module holds one operator as functions of DataFrames: main-text extraction, language
identification, toxicity scoring, license and secret scans, near-duplicate grouping, quality
rules, web archives, sequence packing and benchmark decontamination. ``jobs`` applies each to
the tables of a data folder. The rest of the library does not depend on this package.
"""
