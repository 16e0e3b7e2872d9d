"""Structured Streaming jobs. Each checkpoints its progress and is safe to restart."""
