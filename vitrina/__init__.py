"""Retail analytics on Spark.

Cleans raw online-store order exports and loads them into a validated star schema,
analyses sales over that star, profiles numeric lab tables, and imports flat purchase
and sales feeds into ERP documents. Every job is a DataFrame plan: the heavy work runs
in Spark's JVM operators and scales with the cluster.
"""

__version__ = "0.1.0"
