"""Structured Streaming versions of the workflows that run on message topics."""
