"""Predefined analyses. Each takes a SparkSession and the folder containing the input tables.

Duplicate rows are counted once in all analyses. Those that write intermediate tables or models also
take an `output` folder. If it is omitted, they use a new folder under `spark.checkpoint.dir` and
log its path.
"""
