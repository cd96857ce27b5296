"""General-purpose DataFrame operators missing from Spark. None sends all rows for a key to a single task."""
