"""Lineage between flows.

A *flow* is a domain with its current plan. It reads the tables that its nodes scan and writes its target.
A flow *feeds* (is directly upstream of) any flow that reads its target. Flows are connected through the shared
table rather than pairwise, so a table costs O(writers + readers) instead of O(writers * readers).
"""
