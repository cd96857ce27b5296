"""Captured query plans: validation, current plan selection, node extraction and change history."""
