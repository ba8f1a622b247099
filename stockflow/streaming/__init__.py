"""Structured Streaming jobs that keep stock and accepted ids as checkpointed state."""
