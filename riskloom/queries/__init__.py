"""Predefined queries. Each takes a Spark session and a folder of lending tables.

Queries that write tables or reports use a new scratch folder; the jobs in :mod:`riskloom.plans`
take output folders instead. Where a query can be expressed in SQL, the matching ``_sql`` module
provides a DuckDB reference implementation, and the tests compare the two results.
"""
