"""Training-data preparation: text quality, duplicates, tokenization and web archives.

Operators take DataFrames and general parameters; :mod:`starloom.llm.jobs` binds
them to a folder of tables. Nothing else in the library imports this package.
"""
