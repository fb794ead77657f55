"""Structured Streaming jobs that keep the fact and its summaries current as lines land."""
