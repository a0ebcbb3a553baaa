"""Structured Streaming versions of preprocessing, scoring, monitoring and blending."""
