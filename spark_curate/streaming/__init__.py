"""Structured Streaming jobs: drain a topic, judge every record and store the results exactly once."""
