"""tidewater: entity enrichment and change-data jobs on Apache Spark.

Every operator is a plain function from DataFrame to DataFrame, so it runs the
same way on a batch read of landed topic data and, where the semantics allow,
on a Structured Streaming source.  Jobs are chains of such functions that end
in one or more sinks.
"""

__version__ = "0.1.0"
