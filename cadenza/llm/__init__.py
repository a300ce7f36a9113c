"""Preparation of text corpora for language-model training.

Each module is one operator on DataFrames of documents, web pages or
training examples; ``jobs`` applies them to whole tables under a root
folder.
"""
