"""Structured Streaming: the recurring landing load as a file stream."""
