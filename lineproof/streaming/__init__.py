"""Structured Streaming front ends of the verification jobs."""
