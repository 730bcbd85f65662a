"""Column-level expression helpers.

Except for the spelling score, these take and return Spark SQL strings. SQL strings compose with ``selectExpr``,
``where`` and ``expr``, and need only one JVM call regardless of the size of the expression.
"""
