"""Probability-of-default classifiers: training, validation, explainability and persistence."""
