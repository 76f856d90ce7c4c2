"""Structured Streaming loads of the transaction export."""
