"""Structured Streaming jobs that process incoming files and resume from checkpoints."""
