"""Column-level lineage, parsed from the SQL text in query plans."""
