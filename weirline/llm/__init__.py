"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library depends on this package. Each operator reads only its documented
columns, so inputs may contain additional columns with any name.
"""
