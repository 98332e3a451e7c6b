"""lakemart: an e-commerce data lake built on Spark.

Order messages, user snapshots, product search responses and price polls are
landed in a raw zone, refined into bronze (every line plus lineage), silver
(typed, one row per key) and gold (a star schema), and reported on. Every step
is a DataFrame function; the jobs in :mod:`lakemart.plans` and
:mod:`lakemart.streaming` compose them and handle the storage edges.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
