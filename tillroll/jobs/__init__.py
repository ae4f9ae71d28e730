"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads the tables it needs
with declared schemas and returns a DataFrame; jobs that load or delete also
write new store versions under a fresh folder of ``spark.checkpoint.dir``.
"""
