"""Preparing text corpora for language-model training, at cluster scale.

Each module holds one operator with its own interface; ``quibble.llm.jobs``
has ready-to-run jobs over a data-set folder.  Nothing outside this package
imports it.
"""
