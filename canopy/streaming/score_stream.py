"""Score arriving pool rows with a saved model and append them to a sink.

The source is a folder of Parquet files read with Structured Streaming;
files are taken oldest first, ``max_files`` per micro-batch.  Each batch is
prepared like the training rows, encoded and scored by the saved model, and
appended to a Parquet sink.  The checkpoint and the sink's commit log make
the output exactly-once: a query stopped and started again with the same
checkpoint resumes where it left off, with no lost or repeated rows.  Late
rows are ordinary rows here: nothing is aggregated, so there is no watermark
and nothing is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from canopy.operators import prepare
from canopy.plans.jobs import Classifier
from canopy.sources import model_store


def start_scoring(spark: SparkSession, *, source: str, schema: T.StructType, model_path: str,
                  allowed: Sequence[str], deny: Sequence[str], sink: str, checkpoint: str,
                  key: str = "mbl_no", time_col: str = "load_ts", max_files: int = 1,
                  available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream; returns the running query."""
    encoders, ensemble, _ = model_store.load_classifier(spark, model_path)
    clf = Classifier(encoders, ensemble)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .parquet(source))
    rows = prepare.model_rows_unlabelled(stream, allowed, deny, carry=(time_col,))
    scored = clf.score(rows, keep=[key, time_col])
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(sink)
