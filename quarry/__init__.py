"""quarry: Spark jobs for text, weather-reading, click-stream, message-stream,
table-copy and wide-column-cell data.

The package is organised by role:

* ``functions``  column expressions (tokens, fixed-width fields, JSON envelope, row keys)
* ``sources``    readers: text files, whole files, tables, JDBC, message streams
* ``sinks``      writers: ``key<TAB>value`` text, JDBC, sorted cell tables
* ``operators``  DataFrame-to-DataFrame transforms and aggregations
* ``streaming``  Structured Streaming jobs with checkpoints
* ``plans``      ready-made jobs that read a folder of tables and return a result
"""

__all__ = ["functions", "sources", "sinks", "operators", "streaming", "plans"]
