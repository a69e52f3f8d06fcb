"""Fraud model training, persistence, scoring and diagnostics."""
