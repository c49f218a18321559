"""Structured Streaming jobs over feeds, filings, requests and new edges."""
