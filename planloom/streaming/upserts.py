"""What the streaming jobs share: counting each row once, and keeping a result in a table."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from planloom.functions.times import to_utc_instant
from planloom.storage.tables import KeyedTable


def deduplicate_stream(
    stream: DataFrame, row_id: str, time: str, horizon: str | None = None
) -> DataFrame:
    """Drop the copies of rows seen before.

    Without a ``horizon`` every id is remembered. With one, such as ``7 days``, older ids are forgotten, and
    rows whose ``time`` lies further back than that are ignored.
    """

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[row_id].unique(), batch[row_id]))

    # A stream is deduplicated only after the shuffle, so a flood of copies of one row would all go to one task.
    stream = stream.mapInArrow(thin_out, stream.schema)
    if horizon is None:
        return stream.dropDuplicates([row_id])
    timed = stream.withColumn(
        "_event_time", F.expr(to_utc_instant(time))
    ).withWatermark("_event_time", horizon)
    return timed.dropDuplicatesWithinWatermark([row_id]).drop("_event_time")


def foreach_batch_writer(
    stream: DataFrame, path: str, apply: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """A writer that hands changed rows to ``apply``, which must cope with getting a batch again."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    return writer.foreachBatch(lambda batch, _: apply(batch))


class StreamTable:
    """A streaming aggregate whose present value is kept in the table ``<path>/table``.

    Each update carries a key's whole value, so applying a batch again after a failure changes nothing.
    """

    def __init__(self, aggregate: DataFrame, path: str, keys: Sequence[str]):
        self._table = KeyedTable(
            aggregate.sparkSession, f"{path}/table", aggregate.schema, keys
        )
        self.writer = foreach_batch_writer(aggregate, path, self._table.upsert)

    def read(self) -> DataFrame:
        return self._table.read()
