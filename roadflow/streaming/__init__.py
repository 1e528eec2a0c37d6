"""Structured Streaming jobs: scoring readings into the warehouse and keeping signal timings current."""
