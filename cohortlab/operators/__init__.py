"""Reusable DataFrame operators: ranking, temporal joins, quantiles, tests and models."""
