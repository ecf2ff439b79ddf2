"""Preparing text corpora and embeddings for language-model training.

Each module holds one operator on whole tables: near-duplicate search,
repeated-passage and repeated-line removal, quality and toxicity scoring,
licence detection, source mixing, sequence packing and vector search.
``jobs`` applies them to a folder of tables. No other part of the library
imports this package.
"""
