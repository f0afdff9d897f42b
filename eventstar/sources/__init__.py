"""Readers of exports and feeds, and the warehouse catalog and sinks."""
