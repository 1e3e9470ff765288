"""Fraud models: Spark ML training, a portable table format, scoring and feature attribution."""
