"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own interface; ``jobs`` holds the
ready-made queries over a folder of tables. Operators that need an
intermediate table write it under ``spark.checkpoint.dir``, so that they
survive lost executors.
"""
