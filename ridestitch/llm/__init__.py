"""Prepare text corpora for training: filter, deduplicate, tokenize, pack and search.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless noted otherwise:

- each input row is returned once, with the operator's output columns added, replacing any input
  columns of the same name;
- null text is treated as an empty string, and ids may be null or duplicated;
- empty input produces an empty result.
"""
