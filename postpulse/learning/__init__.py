"""Spark models for clustering, sentiment, entity recognition, topics and forecasting."""
