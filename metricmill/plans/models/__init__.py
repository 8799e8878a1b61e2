"""Predictive models built on MLlib. Each scores every row and is evaluated on held-out data."""
