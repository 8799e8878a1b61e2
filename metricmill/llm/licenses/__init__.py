"""Licence scanning with a positional index of rare words, using only Spark SQL functions."""
