"""Native Spark column expressions for text matching, dates and exact arithmetic."""
