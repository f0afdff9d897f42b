"""Structured Streaming jobs over records in the layout of Spark's Kafka source."""
