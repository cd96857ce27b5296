"""Validate the catalog request queue and derive the catalog's state from it."""
