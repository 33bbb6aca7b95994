"""Spark SQL expressions shared by all jobs.

The helpers take and return SQL expression strings, so they are composable and work in `selectExpr`,
`where` and `spark.sql`. They all compile to built-in functions, so rows are processed entirely in the JVM.
"""
