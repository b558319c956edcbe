"""Readers for log lines, stored log entries and exported statistics."""
