"""Builders for row-level and aggregate Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns a SQL string, for use in `selectExpr`,
`where`, `aliased_columns` and `with_columns`. The expressions run in generated JVM code and give the same
results with ANSI mode on or off. Strings are used instead of `Column` chains because Spark parses a string
in one call, whereas every `Column` operator costs a dozen round trips to the JVM.
"""
