"""dunlin: Spark-native batch and streaming jobs for a life-insurance warehouse and a
retail real-time warehouse.

Subpackages:

* ``operators``  DataFrame -> DataFrame building blocks (pricing, valuation, click logs,
  change data capture, profiling, data quality).
* ``functions``  Column expressions shared by the operators (JSON validity, identity
  numbers, amounts in words, dotted versions, shard keys, month arithmetic).
* ``sources``    Readers and writers: parquet tables, delimited files, JDBC, file-backed
  topics, month-partitioned and day-bucketed sinks.
* ``streaming``  Structured Streaming jobs with checkpointed state.
* ``plans``      Whole jobs with the signature ``(spark, data_dir)`` that read the input
  tables, run the operators, publish their tables and return a DataFrame.
"""

__version__ = "0.1.0"
