"""Layoff reports: import, inspection, cleaning, merging and exploration."""
