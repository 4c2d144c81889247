"""Structured Streaming jobs: live booking with per-session state, and trigger billing."""
