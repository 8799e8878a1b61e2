"""Structured Streaming jobs that keep the metrics, alerts, mart and experiment results current."""
