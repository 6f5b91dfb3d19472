"""sensorwatch: threshold anomaly detection for temperature sensor readings on Spark.

The package is organised as
  functions/  column expressions (decoding, event time, verdicts, validation, city folding)
  operators/  DataFrame -> DataFrame transforms, the same for batch and streaming input
  sources/    message topics, message dumps, landing folders
  streaming/  sinks and restartable streaming jobs
  plans/      named jobs over stored tables, each a function of (spark, tables_dir)
"""

__version__ = "0.1.0"
