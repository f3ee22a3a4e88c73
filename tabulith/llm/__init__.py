"""Operators that prepare text for training language models.

Each operator requires the columns listed in its docstring and ignores all others. An operator that
adds a column overwrites any existing column of the same name. This package is optional: nothing
else in the library imports it.
"""
