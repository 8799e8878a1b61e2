"""Experiment analysis on click-through rate: A/A validation, A/B tests and their diagnostics."""
