"""Structured Streaming pipeline. Every query checkpoints its progress and resumes from its checkpoint."""
