"""Structured Streaming jobs: running token counts, rating upserts and bandit rewards."""
