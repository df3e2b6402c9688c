"""lakeworks: warehouse modelling, versioned tables and parking analytics on Spark.

The package is a set of DataFrame-to-DataFrame functions with I/O at the edges:

* ``sources``   - readers and writers for CSV, JSON, text, Parquet and side files.
* ``functions`` - column expressions: hash keys, strict parsing, occupancy flags, time.
* ``operators`` - Data Vault, point-in-time and star tables, type 2 dimensions,
                  versioned tables on Parquet, clustering, occupancy and fees.
* ``streaming`` - Structured Streaming sources, windowed aggregates and runners.
* ``plans``     - end-to-end jobs that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
