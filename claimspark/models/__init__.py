"""Fraud classifiers: feature encoding, training, persistence, scoring and explainability."""
