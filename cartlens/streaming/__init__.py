"""Structured Streaming jobs: the detector, the scorer, alerts and live report figures."""
