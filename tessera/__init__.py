"""tessera: analytics and ETL jobs on Spark DataFrames.

The package is organised by layer:

* ``sources``    readers and writers (Parquet tables, CSV with missing-value tokens,
                 JSON arrays, JDBC, delimited number lines, JSON/XML exports).
* ``functions``  Column -> Column helpers (text cleaning, calendar ages, vectors).
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, statistics,
                 ordered-sequence operators, array operators, table maintenance).
* ``plans``      the named analyses (rooms, films, census, reviews, listings),
                 each a function of DataFrames, with DuckDB SQL stating the result.
* ``jobs``       entry points taking ``(spark, tables_dir)`` that read the stored
                 tables and run one analysis.
* ``streaming``  incremental raw -> stage -> master promotion with checkpoints.
"""

__version__ = "0.1.0"
