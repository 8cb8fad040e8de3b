"""Operators that turn raw text collections into language-model training data.

Each module holds one operator with its ``run_*`` query, which applies it to a
whole source table.  Nothing outside this package imports it.
"""
