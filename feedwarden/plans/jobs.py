"""The validation jobs: one feed, the whole landing zone, or one file by its path.

Each reads the delivered files under a raw root, validates them against their feed's
contract, publishes under a clean root and returns the per-file report. A job
fails after publishing when some file did not pass, so good rows are never held back; the
raised ``FeedValidationError`` carries the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.publish import Destinations, Run, RunResult, check_verdicts
from feedwarden.operators.uploads import with_current, with_destinations, with_lineage
from feedwarden.session import checkpoint_root, fresh_folder, stage
from feedwarden.sinks import files
from feedwarden.sources.files import list_uploads, read_contract_docs, read_landed_lines


def current_uploads(uploads: DataFrame, feed: str | None = None) -> DataFrame:
    """The current version of every path, optionally of one feed only."""
    cur = with_lineage(with_current(uploads)).where("current")
    if feed is not None:
        cur = cur.where(F.col("feed") == feed)
    return cur.select("upload_id", "file_path", "landed_at")


def run_files(spark: SparkSession, raw_root: str, clean_root: str, contract_docs: DataFrame,
              listing: DataFrame, fail: bool = True, claims: DataFrame | None = None,
              single_files: bool = False, match_by_name: bool = False) -> RunResult:
    """Validate and publish the files of ``listing`` (one upload per path).

    A row count that does not match always fails the run; ``fail`` says whether a verdict
    other than ``passed`` does. ``claims`` are all uploads that have a right to their
    destinations, by default those of ``listing``.
    """
    lines = read_landed_lines(spark, raw_root, listing)
    result = Run(spark, contract_docs, listing, lines, clean_root, claims=claims,
                 single_files=single_files, match_by_name=match_by_name).run()
    return check_verdicts(result) if fail else result


def validate_feed(spark: SparkSession, raw_root: str, clean_root: str,
                  contract_docs: DataFrame, uploads: DataFrame, feed: str,
                  fail: bool = True) -> RunResult:
    """Every current delivery of one feed."""
    return run_files(spark, raw_root, clean_root, contract_docs,
                     current_uploads(uploads, feed), fail)


def validate_landing_zone(spark: SparkSession, raw_root: str, clean_root: str,
                          contract_docs: DataFrame, uploads: DataFrame,
                          fail: bool = True, single_files: bool = False) -> RunResult:
    """Every current delivery of every feed, in one run.

    ``single_files`` publishes each output as one plain file instead of a folder of parts.
    """
    return run_files(spark, raw_root, clean_root, contract_docs, current_uploads(uploads), fail,
                     single_files=single_files)


def validate_file(spark: SparkSession, raw_root: str, clean_root: str,
                  contract_docs: DataFrame, uploads: DataFrame, file_path: str,
                  fail: bool = True) -> RunResult:
    """One delivered file named by its path; the path is the run's only parameter.

    A path that never landed is an error. A file whose clean destination another current
    file also claims is judged but not published.
    """
    current = current_uploads(uploads)
    listing = current.where(F.col("file_path") == file_path)
    if listing.isEmpty():
        raise FileNotFoundError(f"no file has landed at {file_path}")
    return run_files(spark, raw_root, clean_root, contract_docs, listing, fail, claims=current)


def recover_bad_headers(spark: SparkSession, raw_root: str, clean_root: str, contract_docs: DataFrame,
                        uploads: DataFrame, refused: DataFrame) -> DataFrame:
    """Publish deliveries that were refused for their header, where it can be read by name.

    ``refused`` has the ``upload_id`` of each, as a run reports them. A file is recoverable
    when every name of its contract stands in exactly one cell of its header, spaces around
    it and the case of A-Z aside; other columns are ignored, and their order does not matter.
    Returns ``upload_id``, ``recoverable``, ``data_rows``, ``valid_rows`` and
    ``rejected_rows`` (null when it is not), and ``published``, which is false as well where
    another current file claims the same destination.
    """
    current = current_uploads(uploads)
    listing = current.join(refused.select("upload_id").distinct(), "upload_id", "left_semi")
    report = run_files(spark, raw_root, clean_root, contract_docs, listing, fail=False, claims=current,
                       match_by_name=True).report
    return report.select("upload_id", F.col("data_rows").isNotNull().alias("recoverable"), "data_rows", "valid_rows",
                         "rejected_rows", "published")


def validate_folders(spark: SparkSession, raw_root: str, contract_root: str, clean_root: str, fail: bool = True,
                     single_files: bool = False) -> RunResult:
    """Everything under a raw root, by the contracts under a contract root.

    The two folders alone say what has landed and what is expected. A file's upload id is a
    hash of its path.
    """
    return run_files(spark, raw_root, clean_root, read_contract_docs(spark, contract_root),
                     _landed(spark, raw_root), fail, single_files=single_files)


def _landed(spark: SparkSession, raw_root: str) -> DataFrame:
    found = stage(list_uploads(spark, raw_root), "landed")
    if twice := found.groupBy("upload_id").agg(F.count("*").alias("n"), F.min("file_path").alias("p")).where("n > 1").first():
        raise ValueError(f"{twice['p']} shares its upload id with another file")
    return found


def validate_new_files(spark: SparkSession, raw_root: str, contract_root: str, clean_root: str, state: str,
                       fail: bool = True) -> DataFrame:
    """Validate and publish the files that are new or were replaced since the last run.

    ``state`` is a folder of this job's own. It keeps the listing of each run that came to
    its end, so a run that broke off is done again. Unchanged files are not read. Outputs
    that no longer stand for a file, because its new version is refused or because a new file
    claims the same destination, are moved aside. Files that vanished keep their outputs.

    Returns ``file_path``, ``change`` (``new`` or ``replaced``), ``size_bytes``, ``verdict``
    and row counts for each of them. With ``fail``, it raises an error after publishing when
    some of them did not pass.
    """
    now = _landed(spark, raw_root)
    runs = files.list_names(spark, state)
    known = spark.read.schema(now.schema).parquet(f"{state}/{runs[-1]}") if runs else now.limit(0)
    was = known.select("file_path", F.struct("size_bytes", "landed_at").alias("was"))
    changed = stage(now.join(was, "file_path", "left").where(
        "was is null or was.size_bytes != size_bytes or was.landed_at != landed_at").select(
        *now.columns, F.when(F.col("was").isNull(), "new").otherwise("replaced").alias("change")), "changed")
    result = run_files(spark, raw_root, clean_root, read_contract_docs(spark, contract_root),
                       changed.select("upload_id", "file_path", "landed_at"), fail=False, claims=now)

    routes = stage(with_destinations(with_lineage(now)).where("well_formed").select(
        "upload_id", "clean_path", "reject_path"), "routes")
    refused = result.report.where("not published").select("upload_id")
    touched = routes.join(refused, "upload_id", "left_semi").select("clean_path")
    lost = routes.join(touched.distinct(), "clean_path", "left_semi").select(
        F.explode(F.array("clean_path", "reject_path")).alias("path")).distinct()
    Destinations(spark, clean_root).put_all(lost.select(F.lit(None).cast("string").alias("source"), "path"))
    # Names that ascend by time; a listing appears only when it is whole.
    tmp = fresh_folder(checkpoint_root(spark), "listing")
    now.write.parquet(tmp)
    files.move(spark, tmp, f"{state}/{len(runs):08d}")
    if fail:
        check_verdicts(result)
    return changed.select("upload_id", "change", "size_bytes").join(result.report, "upload_id").select(
        "file_path", "change", "size_bytes", "verdict", "data_rows", "valid_rows", "rejected_rows")
