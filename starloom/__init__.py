"""starloom: star-schema ETL and sales reporting for a pet-shop chain, on Spark.

The library turns exported CSV sale records into a staging table, splits them
into typed dimensions and a sales fact, checks their integrity, and computes the
six sales reports and the questions answered from them. Every step is a
DataFrame transformation; storage is Parquet (or JDBC at the edges).

Layout:

* ``functions``  column expressions: typing of dirty text, keys, money rounding.
* ``operators``  DataFrame -> DataFrame steps: staging, star builders, reports,
  report questions, integrity checks and audits.
* ``sources``    the CSV landing folder, the Parquet table store, the table
  catalog and JDBC.
* ``plans``      the pipelines that chain the operators and write the tables.
* ``streaming``  Structured Streaming versions of the staging load and the
  monthly report.
* ``jobs``       one function per job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
