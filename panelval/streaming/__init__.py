"""Structured Streaming jobs: valuing new records, and quarantining malformed deals and season statistics as they arrive."""

__all__ = [
           ]
