"""Reusable DataFrame building blocks used by the published jobs."""
