"""The validation run: check every delivery of a run, publish typed clean rows and
quarantined rejects per delivery, reconcile what was written, and give verdicts.

Plan of one run:

1. Compile the contracts, find each file's header and decide which files may publish.
2. One narrow pass checks every data record of the checked files. It is kept on the
   executors while the outputs are written, so the lines are parsed once.
3. Each feed's valid rows are written in one job and its rejects in another, however many
   deliveries there are. Rows are dealt out by delivery, a few deliveries to a task, as a file
   costs time however small it is. A large delivery is split.
4. The written files are read back and counted per delivery. Any mismatch fails the run,
   and then nothing has been published.
5. Each delivery's folder is moved to its destination. What stood there is moved aside, to
   ``<clean root>.replaced/<run>``, for the owner to keep or purge. A delivery without
   valid rows or without rejects leaves no such output, an earlier one included.

The run then fails when some verdict is not ``passed``. Deliveries that share a clean
destination with another one are written nowhere.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.cells import cell_at, typed_value
from feedwarden.operators.contracts import Contract, load_contracts
from feedwarden.operators.uploads import colliding_uploads
from feedwarden.operators.validation import Validation, padded
from feedwarden.session import checkpoint_root, use_job_conf
from feedwarden.sinks import files
from feedwarden.sinks.writers import CSV_OPTIONS, ERROR_COLUMN
from feedwarden.sources.files import decoded_file_path, escape_glob, list_files, relative_paths
from feedwarden.sources.tables import LandingZone

# Folders moved and feeds written at the same time.
THREADS = 8
# Outputs and rows that one writing task gets at most, about.
TASK_OUTPUTS, TASK_ROWS = 25, 250_000
# Failed deliveries that an error message describes; the report has them all.
DESCRIBED_FAILURES = 5


class FeedValidationError(RuntimeError):
    """The run published its output but some delivery did not pass."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class ReconcileError(RuntimeError):
    """Rows read back from the written output differ from the rows sent."""

    def __init__(self, message: str, reconciliation: DataFrame):
        super().__init__(message)
        self.reconciliation = reconciliation


@dataclass
class RunResult:
    """``report`` and ``reconciliation`` have a row per delivery; ``headers`` has the
    expected and actual header of those refused for it."""

    report: DataFrame
    reconciliation: DataFrame
    headers: DataFrame


def typed_columns(contract: Contract, cells) -> list:
    return [typed_value(cell_at(cells, c.position), c.type, contract.datetime_format)
            .alias(c.out_name) for c in contract.columns]


def reject_columns(contract: Contract, cells) -> list:
    return [cell_at(cells, c.position).alias(c.out_name) for c in contract.columns] + [
        F.col("errors").alias(ERROR_COLUMN)]


def delivery_column(contract: Contract) -> str:
    """A partition column for the upload id that no column of the contract is named like."""
    name, taken = "delivery", {c.out_name.lower() for c in contract.columns}
    while name in taken:
        name += "_"
    return name


def _put_mounted(changes: Iterable[Row], root: str, replaced: str) -> None:
    """``Destinations.put`` for many outputs in a mounted file system; safe to do again after a failure."""
    for source, path in changes:
        target, aside = f"{root}/{path}", f"{replaced}/{path}"
        if source and not os.path.exists(source) and os.path.exists(target):
            continue  # An earlier attempt of this task has moved it.
        if os.path.exists(target):
            os.makedirs(os.path.dirname(aside), exist_ok=True)
            os.rename(target, aside)
        if source:
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.rename(source, target)


class Destinations:
    """The published outputs under a clean root, and how one run changes them."""

    def __init__(self, spark: SparkSession, clean_root: str):
        self.spark, self.root = spark, clean_root.rstrip("/")
        run = uuid.uuid4().hex[:12]
        self.incoming, self.replaced = f"{self.root}.incoming/{run}", f"{self.root}.replaced/{run}"

    def withdraw(self, path: str) -> None:
        """Move aside what stands at ``path``, if anything."""
        if files.exists(self.spark, f"{self.root}/{path}"):
            files.move(self.spark, f"{self.root}/{path}", f"{self.replaced}/{path}")

    def put(self, source: str | None, path: str) -> None:
        """Let the written file or folder ``source`` stand at ``path``, or nothing."""
        self.withdraw(path)
        if source:
            files.move(self.spark, source, f"{self.root}/{path}")

    def put_all(self, changes: DataFrame) -> None:
        """``put`` for every row of ``changes``: ``source``, below this run's incoming folder or null, and ``path``.

        Tasks do it where all machines mount the clean root. Other stores are asked from here.
        """
        root, incoming, replaced = (files.mounted(self.spark, p) for p in (self.root, self.incoming, self.replaced))
        at = self.incoming if root is None else incoming
        changes = changes.select(F.concat(F.lit(f"{at}/"), "source").alias("source"), "path")
        if root is not None:
            changes.repartition(self.spark.sparkContext.defaultParallelism).foreachPartition(
                lambda rows: _put_mounted(rows, root, replaced))
            return
        rows = changes.toLocalIterator()
        with ThreadPoolExecutor(THREADS) as pool:
            # A few at a time, so that the driver never holds all deliveries.
            while some := list(islice(rows, 100 * THREADS)):
                list(pool.map(lambda r: self.put(*r), some))


class Run:
    """One validation run over the deliveries named by ``listing``.

    ``listing`` has ``upload_id``, ``file_path`` and ``landed_at`` and holds one upload
    per path (the version to process); ``lines`` are their numbered physical lines.
    ``claims`` lists all uploads whose destinations count as taken, by default those of
    the run. ``targets`` (``upload_id``, ``writes_clean``, ``writes_rejects``) says instead
    which outputs each delivery replaces. With ``single_files``, each output is one plain
    file instead of a folder of parts; one task writes it, as its format demands. With
    ``match_by_name``, columns in another order or spelling than the contract's are accepted.
    """

    def __init__(self, spark: SparkSession, contract_docs: DataFrame, listing: DataFrame,
                 lines: DataFrame, clean_root: str, contracts: dict[str, Contract] | None = None,
                 claims: DataFrame | None = None, targets: DataFrame | None = None,
                 single_files: bool = False, match_by_name: bool = False):
        use_job_conf(spark)
        self.spark = spark
        self.contracts = load_contracts(contract_docs) if contracts is None else contracts
        self.zone = LandingZone(contract_docs, listing, lines, None)
        self.validation = Validation(self.zone, self.contracts, match_by_name)
        self.claims = listing if claims is None else claims
        self.targets = targets
        self.single_files = single_files
        self.destinations = Destinations(spark, clean_root)
        self.folder = f"{checkpoint_root(spark)}/validation-run-{uuid.uuid4().hex[:12]}"

    # ------------------------------------------------------------------ steps

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to the run's folder and read again."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def _plan(self) -> DataFrame:
        """Per upload: lineage, header, status and the outputs it may replace."""
        plan = self.validation.plan
        if self.targets is None:
            clash = colliding_uploads(self.claims).withColumn("collides", F.lit(True))
            plan = plan.join(clash, "upload_id", "left")
            free = F.col("collides").isNull()
            plan = plan.withColumn("writes_clean", free).withColumn("writes_rejects", free)
        else:
            plan = plan.join(self.targets, "upload_id", "left")
        checked = F.col("status") == "checked"
        for c in ("writes_clean", "writes_rejects"):
            plan = plan.withColumn(c, checked & F.coalesce(c, F.lit(False)))
        return self._kept(plan, "plan")

    def _sizes(self, report: DataFrame) -> dict[tuple[str, str], int]:
        """The feeds that publish and the kinds of their outputs, with the tasks that should write each."""
        counts = {"clean": "valid_rows", "rejects": "rejected_rows"}
        sizes = [F.sum(F.when(F.col(f"writes_{kind}") & (F.col(n) > 0), amount)).alias(f"{kind}_{name}")
                 for kind, n in counts.items() for name, amount in (("outputs", F.lit(1)), ("rows", F.col(n)))]
        return {(r["feed"], kind): ceil(max((r[f"{kind}_outputs"] or 0) / TASK_OUTPUTS, (r[f"{kind}_rows"] or 0) / TASK_ROWS))
                for r in report.where("published").groupBy("feed").agg(*sizes).orderBy("feed").collect() for kind in counts}

    def _write(self, rows: DataFrame, feed: str, kind: str, folder: str, tasks: int) -> None:
        """Write one kind of output of a feed, a folder per delivery."""
        contract = self.contracts[feed]
        cells, clean = F.col("cells"), kind == "clean"
        mine = rows.where((F.col("feed") == feed) & F.col(f"writes_{kind}") &
                          (F.col("errors") == "" if clean else F.col("errors") != ""))
        columns = typed_columns(contract, cells) if clean else reject_columns(contract, cells)
        share = [] if self.single_files else [F.floor(F.col("line_no") / TASK_ROWS)]
        key = delivery_column(contract)
        writer = mine.repartition(tasks, "upload_id", *share).select(
            *columns, F.col("upload_id").alias(key)).write.partitionBy(key)
        if clean:
            writer.parquet(folder)
        else:
            writer.options(**CSV_OPTIONS).csv(folder)

    def _found(self, kind: str) -> DataFrame:
        """Rows and first file of each delivery's written output of one kind, all feeds in one scan.

        Rows are only counted, so no column is read and the feeds' schemas do not matter.
        """
        reader = self.spark.read.schema("row string").option("recursiveFileLookup", "true")
        folder = escape_glob(f"{self.destinations.incoming}/{kind}")
        found = reader.parquet(folder) if kind == "clean" else reader.options(**CSV_OPTIONS).csv(folder)
        delivery = F.regexp_extract("_metadata.file_path", "=(-?[0-9]+)/[^/]*$", 1).cast("bigint")
        return found.groupBy(delivery.alias("upload_id")).agg(
            F.count("*").alias("n"), F.min("_metadata.file_name").alias("file")).withColumn("kind", F.lit(kind))

    def _reconcile(self, report: DataFrame, kinds: set[str]) -> DataFrame:
        counts = self.spark.createDataFrame([], "upload_id bigint, n bigint, file string, kind string")
        for kind in sorted(kinds):
            counts = counts.unionByName(self._found(kind))
        counts = counts.groupBy("upload_id").pivot("kind", ["clean", "rejects"]).agg(
            F.sum("n").alias("n"), F.min("file").alias("file"))
        sent = report.join(counts, "upload_id", "left")
        back = {k: F.coalesce(f"{k}_n", F.lit(0)).cast("bigint") for k in ("clean", "rejects")}
        expected = {"clean": F.when(F.col("writes_clean"), F.col("valid_rows")).otherwise(0),
                    "rejects": F.when(F.col("writes_rejects"), F.col("rejected_rows")).otherwise(0)}
        return self._kept(sent.where("published").select(
            "upload_id", expected["clean"].cast("bigint").alias("expected_valid"), back["clean"].alias("published_valid"),
            expected["rejects"].cast("bigint").alias("expected_rejected"), back["rejects"].alias("published_rejected"),
            ((expected["clean"] == back["clean"]) & (expected["rejects"] == back["rejects"])).alias("ok"),
            "clean_file", "rejects_file"),
            "reconciliation")

    def _move(self, deliveries: DataFrame, folders: dict[tuple[str, str], str]) -> None:
        """Put each delivery's written folders at their destinations; only names change."""
        written = self.spark.createDataFrame(
            [(feed, kind, f"{folder}/{delivery_column(self.contracts[feed])}=") for (feed, kind), folder in folders.items()],
            "feed string, kind string, folder string")
        outputs = deliveries.select("feed", "upload_id", F.inline(F.array(*(
            F.struct(F.lit(kind).alias("kind"), F.col(f"writes_{kind}").alias("writes"), F.col(path).alias("path"),
                     (F.col(n) > 0).alias("filled"), F.col(f"{kind}_file").alias("file"))
            for kind, path, n in (("clean", "clean_dest", "valid_rows"), ("rejects", "reject_dest", "rejected_rows"))))))
        source = F.concat("folder", "upload_id", *([F.lit("/"), "file"] if self.single_files else []))
        self.destinations.put_all(outputs.where("writes").join(written, ["feed", "kind"]).select(
            F.when(F.col("filled"), source).alias("source"), "path"))

    def run(self) -> RunResult:
        plan = self._plan()
        annotated = self.validation.annotated(plan.where("status = 'checked'"))
        flags = plan.select("upload_id", "writes_clean", "writes_rejects")
        rows = annotated.select("upload_id", "line_no", "feed", padded(F.col("cells"), F.col("width")).alias("cells"),
                                "errors").join(flags, "upload_id").persist()
        try:
            report = self._report(plan, rows)
            sizes = self._sizes(report)
            folders = {output: f"{output[1]}/{i}" for i, output in enumerate(sizes)}
            with ThreadPoolExecutor(THREADS) as pool:
                list(pool.map(lambda f: self._write(rows, *f, f"{self.destinations.incoming}/{folders[f]}", sizes[f]),
                              (f for f in folders if sizes[f])))
            reconciliation = self._reconcile(report, {kind for (_, kind), tasks in sizes.items() if tasks})
            if bad := reconciliation.where("not ok").count():
                raise ReconcileError(f"{bad} deliveries read back other row counts than were sent; "
                                     "nothing was published", reconciliation)
            written = reconciliation.select("upload_id", "clean_file", "rejects_file")
            self._move(report.where("published").join(written, "upload_id"), folders)
        finally:
            rows.unpersist()
            if files.exists(self.spark, self.destinations.incoming):
                files.remove_own(self.spark, self.destinations.incoming)
        headers = plan.where("status = 'bad_header'").select(
            "upload_id", "file_path", F.col("expected").alias("expected_header"),
            F.col("header_cells").alias("actual_header"))
        columns = ["upload_id", "file_path", "verdict", "data_rows", "valid_rows", "rejected_rows",
                   "published", "clean_path", "reject_path"]
        return RunResult(report.select(columns), reconciliation.drop("clean_file", "rejects_file"), headers)

    def _report(self, plan: DataFrame, rows: DataFrame) -> DataFrame:
        counts = rows.groupBy("upload_id").agg(
            F.count("*").alias("n_data"), F.count_if(F.col("errors") == "").alias("n_valid"))
        checked = F.col("status") == "checked"
        data, valid = (F.when(checked, F.coalesce(c, F.lit(0))).cast("bigint") for c in ("n_data", "n_valid"))
        verdict = F.when(~checked, F.col("status")).when(data > valid, "bad_rows").otherwise("passed")
        return self._kept(plan.join(counts, "upload_id", "left").select(
            "upload_id", "file_path", "feed", verdict.alias("verdict"), data.alias("data_rows"),
            valid.alias("valid_rows"), (data - valid).alias("rejected_rows"),
            (F.col("writes_clean") | F.col("writes_rejects")).alias("published"),
            F.when(F.col("writes_clean") & (valid > 0), F.col("clean_path")).alias("clean_path"),
            F.when(F.col("writes_rejects") & (data > valid), F.col("reject_path")).alias("reject_path"),
            "writes_clean", "writes_rejects", F.col("clean_path").alias("clean_dest"),
            F.col("reject_path").alias("reject_dest")), "report")


def check_verdicts(result: RunResult) -> RunResult:
    """Fail when any delivery did not pass, naming what was wrong with the first few."""
    failed = result.report.where("verdict != 'passed'")
    if n := failed.count():
        lines = [f"{n} deliveries did not pass validation"]
        shown = failed.join(result.headers.drop("file_path"), "upload_id", "left").orderBy("file_path")
        for r in shown.limit(DESCRIBED_FAILURES).collect():
            why = f"{r['rejected_rows']} bad rows" if r["verdict"] == "bad_rows" else r["verdict"]
            if r["verdict"] == "bad_header":
                why += f": expected {r['expected_header']}, found {r['actual_header']}"
            lines.append(f"{r['file_path']}: {why}")
        raise FeedValidationError("\n".join(lines), result.report)
    return result


def published_files(spark: SparkSession, clean_root: str, contract_docs: DataFrame, report: DataFrame) -> DataFrame:
    """What stands under a clean root after a run that published single files.

    One row per file: its ``path`` below the root, whether it is ``clean`` or ``reject``, the
    ``upload_id`` it came from by the run's ``report``, and the ``rows`` that it holds.
    """
    rows = spark.createDataFrame([], "path string, rows bigint")
    path = relative_paths(spark, clean_root, decoded_file_path()).alias("path")
    reader = spark.read.option("recursiveFileLookup", "true")
    for feed, contract in load_contracts(contract_docs).items():
        folders = f"{escape_glob(clean_root.rstrip('/'))}/*/{escape_glob(feed)}"
        if not files.matches(spark, folders):
            continue
        # Only the folder says whether a file holds rejects, as their names are the deliverer's.
        rejected = path.rlike("/bad/[^/]*$")
        clean = reader.schema(contract.typed_ddl()).option("pathGlobFilter", "*.parquet").parquet(folders)
        bad = reader.options(**CSV_OPTIONS).schema(contract.string_ddl()).option("pathGlobFilter", "*.bad").csv(folders)
        for found in (clean.where(~rejected), bad.where(rejected)):
            rows = rows.unionByName(found.groupBy(path).agg(F.count("*").alias("rows")))
    origin = report.select(F.inline(F.array(
        F.struct(F.col("clean_path").alias("path"), F.lit("clean").alias("kind"), "upload_id"),
        F.struct(F.col("reject_path").alias("path"), F.lit("reject").alias("kind"), "upload_id")))).where("path is not null")
    return (list_files(spark, clean_root).select(F.col("file_path").alias("path"))
            .join(origin, "path", "left").join(rows, "path", "left").select("path", "kind", "upload_id", "rows"))
