"""roadflow: road-traffic analytics on Spark.

Cleans and profiles hourly traffic counts and station metadata, builds
time-of-day and categorical features, summarises volume by direction, lane,
road class and season, trains and evaluates random-forest volume models,
scores batches and streams of readings into a prediction warehouse, answers
history and accuracy questions over that warehouse, and turns junction
congestion into signal timings.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, MLlib and Structured Streaming, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.3.0"
