"""Plain stream sinks for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def console_sink(stream: DataFrame, checkpoint: str, name: str | None = None, rows: int = 20,
                 trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of each micro-batch with whole values, append mode, with its own checkpoint."""
    writer = (stream.writeStream.outputMode("append").format("console").option("truncate", False)
              .option("numRows", rows).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def memory_sink(stream: DataFrame, name: str, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Keep a stream's output in an in-memory table named ``name`` (for small results and tests)."""
    return (stream.writeStream.outputMode(output_mode).format("memory").queryName(name)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
