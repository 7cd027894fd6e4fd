"""Operators for preparing language-model training data.

Every operator takes and returns DataFrames, names its columns by parameter and reads whole
tables and whole texts. ``sluice.llm.queries`` applies them to a data folder; nothing else in the
library imports this package.
"""
