"""Spark runtime utilities: session management, shared scratch storage and size-aware helpers."""
