"""Operators for preparing language-model training data.

Each module holds one operator; ``queries`` applies them to whole tables.
"""
