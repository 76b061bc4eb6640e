"""Continuous validation of a landing zone with Structured Streaming.

Three streaming jobs, each checkpointed so it can stop and restart at any point:

* ``validate_arrivals`` reads landing notices (``upload_id``, ``file_path``,
  ``landed_at``) incrementally and, per micro-batch, validates and publishes the landed
  files with the same ``Run`` as the batch jobs. It writes one report row per upload.
* ``feed_day_totals`` is a stateful streaming aggregation over those reports: running
  per-feed, per-day totals of files, rows, valid rows and rejects.
* ``dedupe_request_stream`` drops repeated trigger messages by comparing each micro-batch
  with the requests written before, so every request is emitted once, however late it is.

Exactly-once comes from Spark's offset and commit logs plus idempotent batch output:
a micro-batch that is replayed after a failure reads the same notices, publishes the
same files to the same destinations (each publish replaces its destination) and skips
its report when a committed copy already exists. Reports are written to a folder
named after the batch and moved into place only when complete, so a downstream stream
never sees a half-written or repeated report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedwarden.operators.contracts import Contract, load_contracts
from feedwarden.operators.publish import Destinations, Run
from feedwarden.operators.uploads import with_destinations, with_lineage, with_path_date
from feedwarden.session import fresh_folder, stage
from feedwarden.sinks import files

NOTICE_SCHEMA = "upload_id bigint, file_path string, landed_at timestamp"

REPORT_SCHEMA = ("upload_id bigint, file_path string, landed_at timestamp, feed string, "
                 "day date, status string, verdict string, data_rows bigint, "
                 "valid_rows bigint, rejected_rows bigint, clean_dest string, "
                 "reject_dest string, batch bigint")

TOTALS_SCHEMA = ("feed string, day date, files bigint, data_rows bigint, valid_rows bigint, "
                 "rejected_rows bigint")

REQUEST_SCHEMA = ("request_id bigint, requested_at timestamp, file_path string, "
                  "requested_by string")

# The state has one small row per destination, or feed and day. Each part of it costs every
# micro-batch a task and some files, however little it holds.
STATE_PARTS = 16

# Lines of the files a micro-batch names: takes the batch's notices, gives
# (upload_id, line_no, line).
LinesFor = Callable[[DataFrame], DataFrame]


def notices(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing notices read as a stream of Parquet files dropped into ``folder``."""
    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _started(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream, with its state in at most ``STATE_PARTS`` parts; a checkpoint keeps their number."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), STATE_PARTS)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _publish_once(spark: SparkSession, folder: str, name: str, df: DataFrame) -> None:
    """Write ``df`` as ``folder/name`` unless a committed copy is there already."""
    final = f"{folder.rstrip('/')}/{name}"
    if files.exists(spark, final):
        return
    tmp = fresh_folder(folder, f"_incoming-{name}")
    df.write.parquet(tmp)
    files.rename(spark, tmp, final)


def _follow(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass a destination's notices on, and say in one more row which upload should stand there now.

    The notices themselves have the ``role`` landed. In the added row, ``upload_id`` is the latest
    upload, and its role is latest, or shared if several paths claim the destination. There is no
    such row when nothing changed, as for an older version that arrives late.
    """
    path, moment, upload_id, shared = state.getOption or (None, None, None, False)
    before = (moment, upload_id, shared)
    for chunk in chunks:
        yield chunk[["upload_id", "file_path", "landed_at"]].assign(role="landed")
        path = chunk["file_path"].iloc[0] if path is None else path
        shared = shared or bool((chunk["file_path"] != path).any())
        last = max(zip(chunk["moment"].tolist(), chunk["upload_id"].tolist()))
        if moment is None or last > (moment, upload_id):
            moment, upload_id = last
    state.update((path, moment, upload_id, shared))
    if before != (moment, upload_id, shared) and not before[2]:
        last_row = chunk[["upload_id", "file_path", "landed_at"]].iloc[-1:]
        yield last_row.assign(upload_id=upload_id, file_path=path, role="shared" if shared else "latest")


def _followed(arrivals: DataFrame) -> DataFrame:
    """Landing notices with what they change at the destinations, by ``_follow``.

    The state store keeps one small row per destination, so no batch goes through history.
    """
    routes = with_destinations(with_lineage(arrivals.select("upload_id", "file_path", "landed_at")))
    moment = F.coalesce(F.unix_micros("landed_at"), F.lit(-1 << 63))
    return (routes.select("upload_id", "file_path", "landed_at", moment.alias("moment"),
                          F.coalesce("clean_path", "file_path").alias("claimed"))
            .groupBy("claimed").applyInPandasWithState(
                _follow, f"{NOTICE_SCHEMA}, role string",
                "file_path string, moment bigint, upload_id bigint, shared boolean",
                "update", GroupStateTimeout.NoTimeout))


def _validate_batch(spark: SparkSession, contract_docs: DataFrame,
                    contracts: dict[str, Contract], lines_for: LinesFor, clean_root: str,
                    reports: str, batch: DataFrame, batch_id: int) -> None:
    """Judge a batch's uploads and bring the published outputs up to date.

    What should stand follows from all uploads so far, whatever order they arrive in, so
    the outputs after the last batch are those of one run over the whole landing zone.
    """
    # A stream's own session plans without adaptive execution, so the steps below use the caller's.
    batch = stage(batch, "arrivals", spark)
    listing = stage(batch.where("role = 'landed'").drop("role").dropDuplicates(["upload_id"]), "listing")
    if listing.isEmpty():
        return
    # One run judges every file, and publishes those that are the latest at their destinations.
    targets = batch.where("role = 'latest'").select(
        "upload_id", F.lit(True).alias("writes_clean"), F.lit(True).alias("writes_rejects"))
    report = Run(spark, contract_docs, listing, lines_for(listing), clean_root, contracts, targets=targets).run().report

    changes = with_destinations(with_lineage(batch.where("role != 'landed'").drop("landed_at"))).where("well_formed")
    # Nothing may stand where the latest file was refused, or where several paths claim the destination.
    gone = changes.join(report.where("published").select("upload_id"), "upload_id", "left_anti")
    Destinations(spark, clean_root).put_all(gone.select(
        F.lit(None).cast("string").alias("source"), F.explode(F.array("clean_path", "reject_path")).alias("path")))

    checked = F.col("verdict").isin("passed", "bad_rows")
    judged = with_path_date(with_destinations(with_lineage(listing))).join(report.select(
        "upload_id", "verdict", "data_rows", "valid_rows", "rejected_rows"), "upload_id").select(
        "upload_id", "file_path", "landed_at", "feed", F.col("path_date").alias("day"),
        F.when(checked, "checked").otherwise(F.col("verdict")).alias("status"), "verdict", "data_rows", "valid_rows",
        "rejected_rows", F.col("clean_path").alias("clean_dest"), F.col("reject_path").alias("reject_dest"))
    _publish_once(spark, reports, f"batch={batch_id}", judged.coalesce(1))


def validate_arrivals(spark: SparkSession, arrivals: DataFrame, contract_docs: DataFrame,
                      lines_for: LinesFor, clean_root: str, reports: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start validating landed files from a stream of landing notices.

    ``lines_for`` gives the numbered lines of a batch's files (for example
    ``sources.files.read_landed_lines`` over the raw root). Reports go to ``reports``
    (one ``batch=N`` folder per micro-batch). ``checkpoint`` keeps the progress and, per
    destination, which upload stands there.
    """
    contracts = load_contracts(contract_docs)

    def each(batch: DataFrame, batch_id: int) -> None:
        _validate_batch(spark, contract_docs, contracts, lines_for, clean_root, reports,
                        batch, batch_id)

    writer = (_followed(arrivals).writeStream.outputMode("update").foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    return _started(spark, writer, available_now)


def read_reports(spark: SparkSession, reports: str) -> DataFrame:
    """Every upload's verdict and counts, with the destinations of its outputs.

    ``clean_path`` and ``reject_path`` are null where there are no such rows, and where
    several paths claim one clean destination, as these are written nowhere.
    """
    rows = spark.read.schema(REPORT_SCHEMA).parquet(reports)
    shared = (rows.groupBy("clean_dest").agg(F.min("file_path").alias("a"), F.max("file_path").alias("b"))
              .where("a != b").select("clean_dest", F.lit(True).alias("shared")))
    free = F.col("shared").isNull()
    return rows.join(shared, "clean_dest", "left").select(
        *(c for c in rows.columns if c not in ("clean_dest", "reject_dest")),
        F.when(free & (F.col("valid_rows") > 0), F.col("clean_dest")).alias("clean_path"),
        F.when(free & (F.col("rejected_rows") > 0), F.col("reject_dest")).alias("reject_path"))


def feed_day_totals(spark: SparkSession, reports: str, snapshots: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Running per-feed, per-day totals over the report stream, kept in the state store.

    Only checked uploads with a real path date count. Each trigger writes the complete
    totals as a new snapshot; the state holds one row per feed and day.
    """
    stream = spark.readStream.schema(REPORT_SCHEMA).parquet(reports)
    totals = (stream.where((F.col("status") == "checked") & F.col("day").isNotNull())
              .groupBy("feed", "day").agg(
                  F.count("*").alias("files"), F.sum("data_rows").alias("data_rows"),
                  F.sum("valid_rows").alias("valid_rows"),
                  F.sum("rejected_rows").alias("rejected_rows")))

    def each(batch: DataFrame, batch_id: int) -> None:
        _publish_once(spark, snapshots, f"snapshot={batch_id}", batch.coalesce(1))

    writer = (totals.writeStream.outputMode("complete").foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    return _started(spark, writer, available_now)


def latest_totals(spark: SparkSession, snapshots: str) -> DataFrame:
    """The newest committed snapshot of the running totals."""
    names = [n for n in files.list_names(spark, snapshots) if n.startswith("snapshot=")]
    if not names:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    last = max(names, key=lambda n: int(n.split("=", 1)[1]))
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{snapshots.rstrip('/')}/{last}")


def dedupe_request_stream(spark: SparkSession, requests: DataFrame, output: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each run request once from a trigger-log stream, as one ``batch=N`` folder of
    ``output`` per micro-batch. A new stream needs a new ``output``.

    Copies of a message are identical, so the request time is part of the key. A batch is
    compared with what was written for its own span of request times: for messages in
    order that is the latest output, and a late one only makes its batch read further back.
    """
    key = ["request_id", "requested_at"]

    def each(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*key, "file_path", "requested_by").dropDuplicates(key)
        if any(n.startswith("batch=") for n in files.list_names(spark, output)):
            at = F.col("requested_at")
            low, high = new.agg(F.min(at), F.max(at)).first()
            span = at.isNull() if low is None else at.isNull() | at.between(low, high)
            known = spark.read.schema(REQUEST_SCHEMA).parquet(output).where(span).select(
                *(F.col(c).alias(f"known_{c}") for c in key))
            same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in key]
            new = new.join(known, same, "left_anti")
        _publish_once(spark, output, f"batch={batch_id}", new)

    files.make_folder(spark, output)
    writer = requests.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _started(spark, writer, available_now)


def read_requests(spark: SparkSession, output: str) -> DataFrame:
    """Every request that ``dedupe_request_stream`` has emitted to ``output``."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(output).drop("batch")


def request_log(spark: SparkSession, folder: str, files_per_batch: int | None = None
                ) -> DataFrame:
    """Trigger-log messages read as a stream of Parquet files dropped into ``folder``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
