"""Incremental jobs on Structured Streaming: star loading, monthly totals and purchase import."""
