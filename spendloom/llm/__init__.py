"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. :mod:`spendloom.llm.queries` applies each of them to a directory of tables.
Nothing else in the library depends on this subpackage.
"""
