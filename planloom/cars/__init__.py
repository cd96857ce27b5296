"""End-to-end example: a small job that processes car feeds and exports its own lineage."""
