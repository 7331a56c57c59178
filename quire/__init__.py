"""quire: book-text analytics, chapter classification and news-clickstream monitoring on Spark.

Every capability is a function over Spark DataFrames (or a job over a folder of Parquet tables) built
from Spark SQL column expressions, MLlib and Structured Streaming, so that Catalyst plans the work and
it scales with the cluster.

Sub-packages:
  functions  column expressions (tokens, name tests, counts, event-time parsing)
  operators  DataFrame -> DataFrame operators (chapters, names, lengths, pairs, features, forest, events)
  sources    readers and writers (Parquet tables, text files, CSV, message streams)
  streaming  streaming sinks and long-running event jobs with checkpoints
  plans      end-to-end jobs over a folder of tables, as a data team schedules them
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
