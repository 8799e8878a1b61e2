"""Quality filtering: fixed thresholds, then robust outlier detection per language and source."""
