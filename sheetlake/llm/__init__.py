"""Preparation of text corpora for language-model training.

Each module is one operator over a DataFrame of documents, vectors or pages;
`queries` applies them to whole tables, and nothing else in the library
imports this subpackage.
"""
