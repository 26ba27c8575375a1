"""Text corpus preparation for language-model training.

The operators take and return DataFrames; `queries` binds each of them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
