"""Structured Streaming reports over arriving invoice lines."""
