"""Continuous scoring of quote requests with Structured Streaming."""
