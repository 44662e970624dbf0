"""Structured Streaming jobs: the event-time detector, the arrival-batch detector and feeds."""
