"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (an id column and
a text column, other columns ignored): quality rules and a quality model,
language identification, secret and licence scans, near-duplicate groups,
toxicity, repeated passages, benchmark leaks and tokenisation.
``parley.llm.queries`` applies them to a folder of tables.
"""
