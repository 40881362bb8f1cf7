"""Structured Streaming versions of the rules and reports, for tables that keep receiving files."""
