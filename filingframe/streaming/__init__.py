"""Structured Streaming jobs over landing folders of reported numbers and filings."""
