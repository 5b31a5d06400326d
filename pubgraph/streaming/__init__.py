"""Structured Streaming over staged delivery files."""
