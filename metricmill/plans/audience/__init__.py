"""Audience dashboard metrics: size, composition, acquisition and churn."""
