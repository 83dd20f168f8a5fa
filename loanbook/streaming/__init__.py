"""Structured Streaming jobs over landed repayment and snapshot files."""
