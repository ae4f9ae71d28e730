"""tillroll: retail order loading and sales reporting on Apache Spark.

The library keeps a three-table star (users, products, orders) on plain
Parquet files.  It validates incoming batches of raw records, merges them
into the star with stable surrogate keys, enforces the declared table
constraints as Spark jobs, and computes the sales reports a dashboard shows.
Every operator is a function from DataFrames to DataFrames; only the loaders
and the store writer touch files.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
