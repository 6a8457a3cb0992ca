"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of documents, pages or vectors;
``queries`` applies them to the tables of a folder.  Nothing else in the
library imports this package.
"""
