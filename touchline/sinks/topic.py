"""Publishing rows to a message topic.

Records follow the topic sink layout ``(topic, key, value)`` with binary key
and value. The sink format is a parameter: ``kafka`` on a cluster that has the
connector (options such as ``kafka.bootstrap.servers``), or any file format,
whose folder then stands in for the topic in tests and local runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_records_of(df: DataFrame, column: str, topic: str) -> DataFrame:
    """Keyless records whose value is the column's text as UTF-8 bytes, unchanged."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col(column).cast("binary").alias("value"),
    )


def publish(records: DataFrame, sink_format: str, options: dict[str, str]) -> None:
    """Deliver every record at least once.

    A topic only appends. A file stand-in is rewritten as a whole, so that a
    rerun of the same records leaves it unchanged.
    """
    mode = "append" if sink_format == "kafka" else "overwrite"
    records.write.format(sink_format).options(**options).mode(mode).save()
