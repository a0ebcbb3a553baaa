"""Cross-validation, hyperparameter search and stacking for MLlib models."""
