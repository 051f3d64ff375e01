"""Preparing web text for training language models: quality rules and
classifiers, near-duplicate removal, source mixing, tokenization, fingerprints,
chat formatting, toxicity scores and web archives.

Every operator takes a DataFrame and the names of its id and text columns,
reads only those, and returns the id with its own columns, so other columns of
the input never clash. Null texts count as empty texts.
"""
