"""Readers and writers for tables, raw CSV lines, predictions and submissions."""
