"""Operators that prepare documents for language-model training.

Each module holds one operator; `queries` applies them to a stored `documents` table.
"""
