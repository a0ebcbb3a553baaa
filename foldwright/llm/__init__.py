"""Operators that turn raw pages and documents into training data for language models.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` column and a
``text`` column. Other columns are ignored and may have any name; document filters pass them through
unchanged. Null text is treated as an empty string, and empty input produces an empty result.
"""
