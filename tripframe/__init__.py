"""tripframe: trip analytics and fare modelling on Spark.

Modules:

* ``tripframe.sources``    typed readers for the trip export, quote requests and feature rows
* ``tripframe.functions``  column expressions: geometry, calendar parts, labels, statistics
* ``tripframe.operators``  DataFrame-to-DataFrame operators: cleaning, profiling, exploration,
  sampling, fitted stages, selection, models, evaluation, validation, scoring, audits
* ``tripframe.plans``      named analyses over the trip tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame
* ``tripframe.streaming``  continuous scoring of quote requests with Structured Streaming
"""

__version__ = "0.1.0"
