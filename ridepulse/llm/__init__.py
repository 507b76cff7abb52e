"""Preparing text corpora for language-model training: operators, and the queries that run them."""
