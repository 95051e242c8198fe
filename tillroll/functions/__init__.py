"""Column-level transformations that use only Spark built-in functions, so execution stays in the JVM.

As in ``pyspark.sql.functions``, each function accepts columns or column names and returns a ``Column``.
"""
