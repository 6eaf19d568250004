"""Readers for API replies, page files, record feeds, sync requests and stored tables."""
