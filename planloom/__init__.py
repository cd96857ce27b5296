"""Planloom: data lineage for fleets of Spark jobs, computed on Spark.

Converts captured query plans into a lineage graph, the requests that publish it to a metadata catalog,
and reports on both. Each feature package contains DataFrame transformations and a ``jobs`` module
that runs them on a directory of input tables.
"""

__version__ = "0.1.0"
