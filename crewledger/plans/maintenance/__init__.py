"""Scheduled maintenance jobs: the annual raise, session purge and fiscal year lock."""
