"""Row-level expressions.

Most take and return Spark SQL strings for use in `selectExpr`, `where` or `expr`. Tables have up to 80
columns, and a SQL string needs one JVM call per column instead of several per operator.
"""
