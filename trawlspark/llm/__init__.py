"""Preparing text corpora for language-model training.

Each module is one operator on tables of documents or web pages: quality
scoring, near-duplicate grouping, benchmark decontamination, source mixing,
token packing, secret scanning, main-text extraction, repetition rules, token
counting, language identification, periodic runs, ranked search and address
rules.  ``queries`` applies each of them to a
store's tables.
"""
