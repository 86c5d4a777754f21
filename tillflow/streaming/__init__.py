"""Structured Streaming jobs. Each commits a micro-batch atomically and resumes where it stopped."""
