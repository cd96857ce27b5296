"""Expression helpers for lineage data: JSON bodies, SQL text and timezone-naive timestamps."""
