"""sessionflow: sessionization and engagement analytics for load-balancer logs on Spark.

Every operator takes and returns a DataFrame and is built from native Spark
expressions, so Catalyst plans it and Tungsten runs it in whole-stage codegen.

Subpackages
-----------
functions   column expressions: log-line parsing, time arithmetic
sources     readers: parquet tables, text / gzip log trees, CSV session files
operators   DataFrame -> DataFrame building blocks: sessions, rankings, disorder
plans       whole batch jobs that read, compute and write results
streaming   Structured Streaming jobs over arriving log files and records
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
