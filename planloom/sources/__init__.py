"""Data sources: input tables, files in other formats, and live queries."""
