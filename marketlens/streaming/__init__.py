"""Structured Streaming jobs that keep the cleaned tables and running reports current."""
