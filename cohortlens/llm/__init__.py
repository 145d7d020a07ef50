"""Operators for preparing language-model training text, and the jobs that run them.

Each module holds one operator with its own interface; ``jobs`` applies them to
whole tables. Nothing else in the library imports this package.
"""
