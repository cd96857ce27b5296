"""Send DataFrames of requests from the executors.

Attempts are persisted as they are made and always read back from storage, so evaluating receipts never resends
requests. Delivery is at-least-once: if an executor is lost, its unfinished tasks resend their requests. This is
safe for a catalog that upserts by qualified name.
"""

from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import batched, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from planloom.delivery.client import CatalogClient
from planloom.functions.strict_json import fingerprint
from planloom.operators.rows import skew_join
from planloom.session import register_module_by_value
from planloom.storage.folders import Folder, writer_with_success_marker, work_folder
from planloom.storage.scratch import saved
from planloom.storage.tables import CommitLog, replace_table

register_module_by_value(__name__)

# 409 means that the resource already exists in the catalog.
ACKNOWLEDGED = "(status BETWEEN 200 AND 299 OR status = 409) IS TRUE"
RETRYABLE = "(status IS NULL OR status = 429 OR status >= 500)"
# The request body is invalid, so a retry would also be rejected.
PERMANENTLY_REJECTED = "(status IN (400, 413, 422)) IS TRUE"

_RECEIPT_SCHEMA = (
    "attempt int, sent_at timestamp_ntz, latency_ms int, status int, response string, error_text string,"
    " is_last boolean"
)
_LOG_SCHEMA = f"request_hash binary, body_hash binary, slice int, {_RECEIPT_SCHEMA}"
_SEND_ONLY_COLUMNS = ("body", "replaces", "provides", "needs", "blocked")
_REQUESTS_PER_FILE = 10_000
# Digests don't compress, so they dominate the size of a log row. Existing logs may contain longer digests.
_DIGEST_BYTES = 16
_COMPRESSION = "zstd"


def _truncate_digest(digest: Column | str) -> Column:
    return F.substring(digest, 1, _DIGEST_BYTES)


def _sending(requests: DataFrame, catalog: CatalogClient) -> DataFrame:
    """Return one row per attempt, with receipt columns in place of the body. Every evaluation sends the requests.

    Requests may declare dependencies through ``provides`` and ``needs``. A request is skipped if it is ``blocked``
    or depends on an earlier request in the same task that failed or was skipped.
    """
    passthrough_schema = requests.drop(*_SEND_ONLY_COLUMNS).schema
    receipt_schema = StructType.fromDDL(_RECEIPT_SCHEMA)
    receipt_fields = list(to_arrow_schema(receipt_schema))

    def send_batch(batch: pa.RecordBatch, missing_deps: set[str]) -> Iterator[tuple]:
        columns = (
            (
                batch[name].to_numpy(zero_copy_only=False)
                if name in batch.column_names
                else repeat(None)
            )
            for name in ("endpoint", *_SEND_ONLY_COLUMNS)
        )
        for row_index, (
            endpoint,
            body,
            replaces,
            provides,
            needs,
            blocked,
        ) in enumerate(zip(*columns)):
            should_send = not blocked and (
                needs is None or missing_deps.isdisjoint(needs)
            )
            receipts = catalog.send(endpoint, body, replaces) if should_send else []
            if provides is not None and not (receipts and receipts[-1].acknowledged):
                missing_deps.add(provides)
            yield from (
                (*receipt, receipt is receipts[-1], row_index) for receipt in receipts
            )

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing_deps = set()
        with closing(catalog):
            for batch in batches:
                attempts = list(send_batch(batch, missing_deps))
                batch = batch.select(passthrough_schema.names).take(
                    pa.array([row[-1] for row in attempts], pa.int32())
                )
                for index, field in enumerate(receipt_fields):
                    batch = batch.append_column(
                        field, pa.array([row[index] for row in attempts], field.type)
                    )
                yield batch

    return requests.mapInArrow(
        send_partition, StructType([*passthrough_schema, *receipt_schema])
    )


def deliver(
    requests: DataFrame, catalog: CatalogClient, path: str, order: Sequence[str] = ()
) -> DataFrame:
    """Post each row's ``body`` to its ``endpoint``, write all attempts to ``path``, and return the last per request.

    Each task sends its rows synchronously. Requests exploded from one source row, such as a plan or a document, are
    therefore sent in order, while different source rows are processed in parallel. ``order`` lists the source row's
    key and the sequence column. When it is set, all tasks build requests even if the catalog limits concurrent senders.
    """
    if catalog.max_senders and order:
        requests = requests.repartition(
            catalog.max_senders, order[0]
        ).sortWithinPartitions(*order)
    elif catalog.max_senders:
        requests = requests.coalesce(catalog.max_senders)
    return (
        replace_table(_sending(requests, catalog), path)
        .where("is_last")
        .drop("is_last")
    )


class DeliveryLog:
    """Log of all delivery attempts under ``path``, with one commit per slice. ``keys`` uniquely identify a request."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog: CatalogClient,
        keys: Sequence[str],
    ):
        self._spark = spark
        self._catalog = catalog
        self._keys = keys
        self._writes = CommitLog(spark, f"{path}/attempts")

    def identified(self, requests: DataFrame) -> DataFrame:
        """Add ``request_hash`` and ``body_hash``, which identify a request and its content in the log."""
        hash_inputs = {"request_hash": self._keys, "body_hash": ("endpoint", "body")}
        return requests.withColumns(
            {
                name: _truncate_digest(fingerprint(F.struct(*cols)))
                for name, cols in hash_inputs.items()
            }
        )

    def with_outcomes(self, requests: DataFrame) -> DataFrame:
        """Add ``attempts``, the latest ``status`` and ``response``, and ``outcome`` (delivered, failed or held_back).

        A request whose body has changed since its latest attempt is treated as unsent.
        """
        attempts = self._spark.read.schema(_LOG_SCHEMA).parquet(
            *(commit.folder.path for commit in self._writes.live())
        )
        attempts = attempts.withColumns(
            {name: _truncate_digest(name) for name in ("request_hash", "body_hash")}
        )
        history = attempts.groupBy("request_hash").agg(
            F.expr("int(count(*)) AS attempts"),
            F.expr("max(struct(slice, attempt, body_hash, status, response)) AS _last"),
        )
        body_matches = F.expr("body_hash = _last.body_hash")
        history_cols = {
            "attempts": "attempts",
            "status": "_last.status",
            "response": "_last.response",
        }
        outcome_expr = f"CASE WHEN {ACKNOWLEDGED} THEN 'delivered' WHEN attempts > 0 THEN 'failed' ELSE 'held_back' END"
        # Request hashes are unique, so the join key is not skewed and the join can reuse the aggregation's shuffle.
        joined = requests.join(history, "request_hash", "left").select(
            *requests.columns,
            *(
                F.when(body_matches, F.col(col)).alias(name)
                for name, col in history_cols.items()
            ),
        )
        return joined.fillna(0, ["attempts"]).withColumn(
            "outcome", F.expr(outcome_expr)
        )

    def send(
        self, requests: DataFrame, order: Sequence[str] = (), files: int = 0
    ) -> DataFrame:
        """Send one slice of requests hashed by ``identified``, and return the last attempt for each.

        If ``order`` is set, a single task sends the requests sequentially, so the slice must be small. If the input
        has enough size-limited ``files`` for one per sender, the tasks that read them send them without a shuffle.
        """
        max_senders = self._catalog.max_senders
        parallelism = self._spark.sparkContext.defaultParallelism
        if order:
            requests = requests.repartition(1).sortWithinPartitions(*order)
        elif files < min(max_senders or parallelism, parallelism):
            num_partitions = max_senders or int(
                self._spark.conf.get("spark.sql.shuffle.partitions")
            )
            requests = requests.repartition(num_partitions, "request_hash")
        elif max_senders:
            requests = requests.coalesce(max_senders)
        commit = self._writes.next()
        attempts = _sending(requests, self._catalog).withColumn(
            "slice", F.lit(commit.number)
        )
        writer_with_success_marker(attempts).parquet(
            commit.folder.path, compression=_COMPRESSION
        )
        return (
            self._spark.read.schema(attempts.schema)
            .parquet(commit.folder.path)
            .where("is_last")
        )


class PhasedDelivery:
    """Phase-by-phase delivery that can be resumed with the same or different requests.

    Requests are first staged to files at full parallelism, keeping the body only for those due to be sent. Each
    phase is then sent in slices of ``files_per_slice`` files, so at most one slice is resent after a crash. Each
    slice is distributed across all senders, so a large run does not delay the others. If a request fails, the later
    phases of its run are held back.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog: CatalogClient,
        run: str = "run_id",
        keys: Sequence[str] = ("request_id",),
        files_per_slice: int = 256,
    ):
        self._spark = spark
        self._run = run
        self._files_per_slice = files_per_slice
        self._log = DeliveryLog(spark, path, catalog, keys)

    def send(self, requests: DataFrame, last_phase: int | None = None) -> DataFrame:
        """Send open requests up to ``last_phase``, and return all ``requests`` as in ``DeliveryLog.with_outcomes``.

        A request is open unless the catalog has acknowledged or permanently rejected it with the same body.
        """
        outcomes = self._log.with_outcomes(self._log.identified(requests))
        state_expr = f"CASE WHEN {ACKNOWLEDGED} THEN 'done' WHEN {PERMANENTLY_REJECTED} THEN 'refused' ELSE 'open' END AS state"
        staged = outcomes.selectExpr(
            *requests.columns, "request_hash", "body_hash", state_expr
        )
        should_send = (
            "state = 'open'"
            if last_phase is None
            else f"state = 'open' AND phase <= {last_phase}"
        )
        staged = staged.withColumn("body", F.expr(f"IF({should_send}, body, NULL)"))
        outbox = Folder(self._spark, work_folder(self._spark, "outbox"))
        writer = staged.write.partitionBy("state", "phase").option(
            "maxRecordsPerFile", _REQUESTS_PER_FILE
        )
        writer.parquet(outbox.path, compression=_COMPRESSION)
        reader = self._spark.read.schema(staged.schema).option("basePath", outbox.path)

        staged = reader.parquet(outbox.path)
        failures = staged.where("state = 'refused'").select(self._run, "phase")
        for phase in sorted(
            int(name.removeprefix("phase=")) for name in (outbox / "state=open").names()
        ):
            if last_phase is not None and phase > last_phase:
                break
            # Materialize the blocked runs so Spark knows their size and can broadcast them when small, which avoids
            # shuffling request bodies.
            blocked_runs = saved(
                failures.where(F.col("phase") < phase).select(self._run).distinct(),
                "stopped-runs",
            )
            phase_files = reader.parquet(
                (outbox / "state=open" / f"phase={phase}").path
            ).inputFiles()
            log_files = []
            for slice_files in batched(sorted(phase_files), self._files_per_slice):
                pending = skew_join(
                    reader.parquet(*slice_files).drop("state"),
                    blocked_runs,
                    [self._run],
                    "left_anti",
                )
                log_files += (
                    receipts := self._log.send(pending, files=len(slice_files))
                ).inputFiles()
            failed = (
                self._spark.read.schema(receipts.schema)
                .parquet(*log_files)
                .where(f"is_last AND NOT {ACKNOWLEDGED}")
            )
            failures = failures.unionByName(failed.select(self._run, "phase"))
        return self._log.with_outcomes(staged.drop("body", "state")).drop(
            "request_hash", "body_hash"
        )
