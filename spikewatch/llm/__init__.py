"""Corpus preparation: operators that turn raw documents and pages into training data.

Each module holds one operator with its own interface (DataFrame in,
DataFrame out); :mod:`spikewatch.llm.jobs` applies them to the tables of a
data folder.  Nothing else in the library imports this subpackage.
"""
