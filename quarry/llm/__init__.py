"""Operators for preparing language-model training data: fingerprints,
language-model scores, shards, near-duplicate groups, benchmark matches,
repeated lines, token files, URL verdicts, toxicity scores and packing.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables ``documents``, ``benchmark``, ``labels``
and ``pages``.  Nothing else in the library imports this package.
"""
