"""Feature preparation, cross-validated training and blending for large tables on Spark."""

__version__ = "0.1.0"

DEFAULT_SEED = 42
