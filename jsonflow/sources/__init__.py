"""Readers: feed tables, JSON-lines directories (batch and stream) and stored person tables."""
