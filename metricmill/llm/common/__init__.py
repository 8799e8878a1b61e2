"""Shared utilities for corpus operators: token arrays, Arrow batches and model fitting."""
