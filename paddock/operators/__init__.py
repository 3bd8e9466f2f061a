"""Reusable DataFrame operators: profiling, quantiles, features, correlation, models, evaluation."""
