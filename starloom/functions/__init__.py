"""Column-level rules shared by the silver models and the reports.

See :mod:`starloom.functions.columns`.
"""
