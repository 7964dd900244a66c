"""Row-level expressions, built as Spark SQL strings.

A base table has hundreds of derived columns. SQL strings send the whole projection to the JVM in one `selectExpr`,
whereas `Column` objects would need thousands of Py4J calls. Wrap an expression in `pyspark.sql.functions.expr` to get
a `Column`. Arguments are SQL expressions unless documented otherwise.
"""
