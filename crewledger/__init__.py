"""Spark jobs for cleaning and analyzing layoff reports and maintaining city workforce tables."""

__version__ = "0.1.0"
