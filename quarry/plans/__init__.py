"""Ready-made jobs over a folder of Parquet tables.

Each query function takes ``(spark, folder)`` and returns a DataFrame. Jobs
that produce files (sorted text, cell tables, stream landings) run to
completion into a fresh folder under ``spark.checkpoint.dir`` and return what
they wrote, read back. Where plain SQL over the same tables states the result
exactly, a ``*_SQL`` constant beside the query holds it as a cross-check.
"""
