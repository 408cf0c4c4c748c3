"""Detect and explain bursts of activity in short, timestamped posts with Apache Spark."""

__version__ = "0.1.0"
