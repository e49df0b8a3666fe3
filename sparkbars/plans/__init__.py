"""Named jobs: each takes ``(spark, table_dir)`` and returns a DataFrame.

A job reads the landed tables of ``table_dir`` and composes operators into
one lazy plan; nothing is collected except small parameter lookups.
"""
