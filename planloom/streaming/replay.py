"""Backfill a streaming job by replaying stored tables through a file source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from planloom.functions.times import EPOCH, seconds_between
from planloom.storage.folders import Folder, work_folder


class StreamReplay:
    """Splits tables by arrival time into ``batches`` batches with similar row counts and replays them in order.

    The job stops after each batch and restarts from its checkpoint for the next, as it would under a scheduler.
    Its state store uses the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, batches: int = 3):
        self.spark = spark
        self._root = Folder(spark, work_folder(spark, "replay"))
        self._batches = batches
        self._feeds: list[Folder] = []

    def stream(self, df: DataFrame, arrival_col: str) -> DataFrame:
        """Return a stream that replays all rows of ``df``, roughly ordered by ``arrival_col``."""
        feed_dir = self._root / str(len(self._feeds))
        self._feeds.append(feed_dir)
        epoch_seconds = seconds_between(EPOCH, arrival_col)
        percentiles = [i / self._batches for i in range(1, self._batches + 1)]
        bounds = df.select(
            F.percentile_approx(F.expr(epoch_seconds), percentiles, 100)
        ).first()[0]
        batch_id = F.expr(
            " + ".join(
                [
                    "0",
                    *(
                        f"int(({epoch_seconds} > {bound}) IS TRUE)"
                        for bound in (bounds or [])[:-1]
                    ),
                ]
            )
        )
        df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
            (feed_dir / "waiting").path
        )
        (feed_dir / "inbox").create()
        reader = self.spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet((feed_dir / "inbox").path)

    def run(self, writer: DataStreamWriter) -> None:
        """Replay all batches through a job that reads this replay's streams."""
        for batch_id in range(self._batches):
            for feed_dir in self._feeds:
                batch_dir = feed_dir / "waiting" / f"batch={batch_id}"
                if batch_dir.exists():
                    batch_dir.move_to(feed_dir / "inbox" / str(batch_id))
            writer.trigger(availableNow=True).start().awaitTermination()
