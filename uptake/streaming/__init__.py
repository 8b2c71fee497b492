"""Structured Streaming jobs over the sources, with checkpointed progress and durable sinks."""
