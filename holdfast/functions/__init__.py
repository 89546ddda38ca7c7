"""Scalar expressions, built as Spark SQL strings for `selectExpr`, `where` and `F.expr`.

Parsing a string takes one JVM call, while building the same expression from `Column` operators takes dozens. On a
forty-column table, using strings saves seconds per job and produces the same query plan.
"""
