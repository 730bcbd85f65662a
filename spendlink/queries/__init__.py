"""Predefined queries over a folder of source tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that run a write job use a scratch warehouse in the cluster's shared folder and return the output read from it.
To persist the tables, call the job in ``spendlink.plans`` or ``spendlink.streaming`` with your own warehouse.
"""
