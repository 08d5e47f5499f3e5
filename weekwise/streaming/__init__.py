"""Structured Streaming jobs that keep the state tables and counts current as rows land."""
