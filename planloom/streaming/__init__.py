"""Structured Streaming jobs that keep tables up to date as captures, requests and attempts arrive.

Rows can arrive days late or be duplicated, and neither may cause data loss, so no job uses a watermark by default.
Instead, the jobs keep their state small (a few numbers per key) and write only the keys that changed.
"""
