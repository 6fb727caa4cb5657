"""SQL expression builders, and the few NumPy routines that run on executors.

The builders take and return Spark SQL strings. Each operator on a PySpark ``Column`` makes about
twenty JVM calls, which added seconds to the planning of every job and streaming batch.
"""
