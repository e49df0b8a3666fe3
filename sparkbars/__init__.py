"""sparkbars: market-data cleaning, quality and futures analytics as Spark DataFrame jobs.

Every operator takes one DataFrame holding all series (symbols, products,
providers) and returns a DataFrame, so a job over thousands of series is a
single Spark plan. Sub-packages:

- ``sources``: table readers, landed-payload parsers and Parquet/CSV/JSON sinks.
- ``functions``: reusable column expressions (severity grading, safe maths).
- ``operators``: DataFrame -> DataFrame transformations.
- ``plans``: named end-to-end jobs taking ``(spark, table_dir)``.
- ``streaming``: the incremental bar-store maintenance stream.
"""

__version__ = "0.1.0"
