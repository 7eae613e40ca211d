"""tillroll: retail, HR and behavioural analytics as Spark DataFrame jobs.

Layout:
  functions/  column expressions (text cleaning, date parsing, exact ratios, JSON)
  operators/  reusable DataFrame -> DataFrame building blocks (top-k, pair joins, SCD2 merge)
  sources/    readers for delimited, JSON, ORC, Parquet, catalog and JDBC data
  sinks/      table writers: partition overwrite, bucketing, staging swaps, compaction
  plans/      the analytics themselves, as pure transforms over DataFrames
  jobs/       bindings of the plans to a folder of Parquet tables, with reference SQL
  streaming/  Structured Streaming jobs with idempotent, restartable sinks
"""

__version__ = "0.1.0"
