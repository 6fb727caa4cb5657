"""Built-in reports. Each takes a SparkSession and a Parquet data directory and returns a DataFrame.

Reports with a ``_corrected`` suffix or no classic counterpart use the corrected rules. Reports
that publish tables write them under ``output``, which defaults to a new directory next to the
session's checkpoints. The ``sql`` directory has plain DuckDB SQL equivalents of the exact reports.
"""
