"""Jobs over delivered files: raw and typed scans, parse-mode reports and the
publishing writers (clean Parquet table, reject CSV, text parts, one named CSV).

Each takes the raw root the files lie under and the upload listing that names them,
plus an output folder where it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators import scans as S
from feedwarden.operators.contracts import Contract, fixed_contract, load_contracts
from feedwarden.operators.publish import reject_columns, typed_columns
from feedwarden.operators.validation import Validation, padded
from feedwarden.plans.records import csv_encode_cells
from feedwarden.plans.jobs import current_uploads
from feedwarden.session import fresh_folder, stage
from feedwarden.sinks import files, writers
from feedwarden.sources.files import list_files, read_landed_lines
from feedwarden.sources.tables import LandingZone

# The eight-column sample feed of the parse-mode report: two text, two integer,
# two floating-point and two datetime fields, all nullable.
SAMPLE_FEED = "feed"
SAMPLE_DATETIME_FORMAT = "yyyy/MM/dd HH:mm:ss"
SAMPLE_COLUMNS = [
    ("FIELD_1", "str", False), ("FIELD_2", "str", False),
    ("FIELD_3", "int", False), ("FIELD_4", "int", False),
    ("FIELD_5", "double", False), ("FIELD_6", "double", False),
    ("FIELD_7", "datetime", False), ("FIELD_8", "datetime", False),
]

LINEAGE_PARTITIONS = ["source", "year", "month", "day", "file_name"]


def sample_contract() -> Contract:
    return fixed_contract(SAMPLE_FEED, SAMPLE_DATETIME_FORMAT, SAMPLE_COLUMNS)


def feed_lines(spark: SparkSession, raw_root: str, uploads: DataFrame,
               feed: str) -> tuple[DataFrame, DataFrame]:
    """Listing of the feed's current files and their numbered lines."""
    listing = current_uploads(uploads, feed)
    return listing, read_landed_lines(spark, raw_root, listing)


def scan_raw(spark: SparkSession, raw_root: str, uploads: DataFrame, feed: str,
             width: int) -> DataFrame:
    """Every record of the feed's files, header included, as ``width`` positional strings."""
    listing, lines = feed_lines(spark, raw_root, uploads, feed)
    recs = S.with_paths(S.records(lines), listing)
    return recs.select("file_path", *S.raw_columns(recs, width))


def scan_strings(spark: SparkSession, raw_root: str, uploads: DataFrame, feed: str,
                 contract: Contract) -> DataFrame:
    """Data records bound to the contract's names by position, all as strings."""
    listing, lines = feed_lines(spark, raw_root, uploads, feed)
    recs = S.with_paths(S.data_records(lines), listing)
    return recs.select(*S.string_columns(contract), "file_path")


def scan_typed(spark: SparkSession, raw_root: str, uploads: DataFrame, contract: Contract,
               mode: str, listing: DataFrame | None = None) -> DataFrame:
    """Typed read of a feed's data records under a parse mode."""
    if listing is None:
        listing = current_uploads(uploads, contract.feed)
    lines = read_landed_lines(spark, raw_root, listing)
    return S.typed_read(S.data_records(lines), contract, mode)


def parse_mode_report(spark: SparkSession, raw_root: str, uploads: DataFrame,
                      contract: Contract) -> DataFrame:
    """Per file of the feed: records and what each parse mode yields."""
    return _mode_report(*feed_lines(spark, raw_root, uploads, contract.feed), contract)


def _mode_report(listing: DataFrame, lines: DataFrame, contract: Contract) -> DataFrame:
    counts = S.mode_counts(S.data_records(lines), contract)
    out = listing.select("upload_id").join(counts, "upload_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "upload_id",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ("records", "permissive_rows", "dropmalformed_rows")],
        F.coalesce("failfast_ok", F.lit(True)).alias("failfast_ok"))


def failfast_files(spark: SparkSession, raw_root: str, uploads: DataFrame,
                   contract: Contract) -> DataFrame:
    """Fail-fast reads of each file on its own, keeping the files that read cleanly.

    Which files would fail is decided by one grouped pass; the fail-fast read then runs
    once over the files that pass, so a malformed file can never reach it. Both start from
    the same numbered lines, as reading the files again would cost as much as the checks.
    """
    listing, lines = feed_lines(spark, raw_root, uploads, contract.feed)
    good = stage(_mode_report(listing, lines, contract).where("failfast_ok").select("upload_id"), "well-formed")
    return S.typed_read(S.data_records(lines.join(good, "upload_id", "left_semi")), contract, "failfast")


def _feed_validation(spark: SparkSession, raw_root: str, contract_docs: DataFrame,
                     uploads: DataFrame, feed: str) -> tuple[Validation, Contract]:
    listing, lines = feed_lines(spark, raw_root, uploads, feed)
    contracts = load_contracts(contract_docs)
    if feed not in contracts:
        raise KeyError(f"feed {feed!r} has no valid contract")
    v = Validation(LandingZone(contract_docs, listing, lines, None), contracts)
    return v, contracts[feed]


def _replace_partitions(v: Validation, rows: DataFrame, folder: str, kind: str, options: dict[str, str]) -> None:
    """Write ``rows`` so that each checked delivery's partition holds its rows and no others.

    Overwriting replaces the partitions that have rows now. Those of deliveries that have
    none any more are moved aside, to ``<folder>.replaced``.
    """
    spark = rows.sparkSession
    before = list_files(spark, folder) if files.exists(spark, folder) else None
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(kind).options(**options)
     .partitionBy(*LINEAGE_PARTITIONS).save(folder))
    if before is None:
        return
    # Every write names its files anew, so a file of the same name belongs to an untouched partition.
    part = F.regexp_replace("file_path", "/[^/]*$", "")
    untouched = before.join(list_files(spark, folder), "file_path", "left_semi").select(part.alias("folder")).distinct()
    checked = v.plan.where("status = 'checked'").select(
        F.concat_ws("/", *(F.concat(F.lit(f"{c}="), c) for c in LINEAGE_PARTITIONS)).alias("part"))
    # Spark escapes some characters in the names of partition folders.
    stale = untouched.withColumn("part", F.url_decode(F.replace("folder", F.lit("+"), F.lit("%2B")))).join(checked, "part")
    aside = fresh_folder(f"{folder.rstrip('/')}.replaced", "run")
    for row in stale.toLocalIterator():
        files.move(spark, f"{folder.rstrip('/')}/{row['folder']}", f"{aside}/{row['folder']}")


def publish_clean_table(spark: SparkSession, raw_root: str, contract_docs: DataFrame,
                        uploads: DataFrame, feed: str, folder: str) -> DataFrame:
    """Typed valid rows of the feed's checked files in one parallel write, read back.

    The table is partitioned by source, year, month, day and file name, so the files of
    one delivery share a folder and re-publishing a delivery overwrites only it.
    """
    v, contract = _feed_validation(spark, raw_root, contract_docs, uploads, feed)
    valid = v.annotated().where("errors = ''")
    rows = valid.select(*typed_columns(contract, F.col("cells")), *LINEAGE_PARTITIONS)
    _replace_partitions(v, rows, folder, "parquet", {})
    schema = contract.typed_ddl() + ", " + ", ".join(f"{c} STRING" for c in LINEAGE_PARTITIONS)
    return spark.read.schema(schema).parquet(folder)


def publish_reject_table(spark: SparkSession, raw_root: str, contract_docs: DataFrame,
                         uploads: DataFrame, feed: str, folder: str) -> DataFrame:
    """Rejected rows of the feed's checked files as CSV with a header, partitioned like the
    clean table, read back as strings."""
    v, contract = _feed_validation(spark, raw_root, contract_docs, uploads, feed)
    bad = v.annotated().where("errors != ''")
    bad = bad.withColumn("cells", padded(F.col("cells"), F.col("width")))
    rows = bad.select(*reject_columns(contract, F.col("cells")), *LINEAGE_PARTITIONS)
    _replace_partitions(v, rows, folder, "csv", writers.CSV_OPTIONS)
    names = [c.out_name for c in contract.columns] + [writers.ERROR_COLUMN]
    return writers.read_rejects(spark, [folder], names + LINEAGE_PARTITIONS).select(*names, "file_name")


def valid_cells(spark: SparkSession, raw_root: str, contract_docs: DataFrame,
                uploads: DataFrame, feed: str) -> tuple[DataFrame, Contract]:
    v, contract = _feed_validation(spark, raw_root, contract_docs, uploads, feed)
    return (v.annotated().where("errors = ''")
            .select(padded(F.col("cells"), F.col("width")).alias("cells"))), contract


def write_encoded_lines(spark: SparkSession, raw_root: str, contract_docs: DataFrame,
                        uploads: DataFrame, feed: str, folder: str) -> DataFrame:
    """Valid rows as headerless CSV text parts written in parallel, read back as lines."""
    cells, _ = valid_cells(spark, raw_root, contract_docs, uploads, feed)
    writers.write_text_lines(cells.select(csv_encode_cells(F.col("cells")).alias("value")),
                             folder)
    return spark.read.option("lineSep", "\n").text(folder)


def stage_typed_parts(spark: SparkSession, raw_root: str, contract_docs: DataFrame,
                      uploads: DataFrame, feed: str, folder: str) -> DataFrame:
    """Typed valid rows staged as headerless CSV parts, then re-read with the schema."""
    v, contract = _feed_validation(spark, raw_root, contract_docs, uploads, feed)
    typed = v.annotated().where("errors = ''").select(*typed_columns(contract, F.col("cells")))
    opts = {"header": "false", "escape": "\\", "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    typed.write.mode("overwrite").options(**opts).csv(folder)
    return spark.read.options(**opts).schema(contract.typed_ddl()).csv(folder)


def export_named_csv(df: DataFrame, folder: str, name: str, header: bool = True) -> DataFrame:
    """Write ``df`` as one CSV file ``folder/name`` and read its records back as text."""
    path = writers.write_named_csv(df, folder, name, header)
    options = writers.CSV_OPTIONS | {"header": str(header).lower()}
    schema = ", ".join(f"`{c}` STRING" for c in df.columns)
    return df.sparkSession.read.options(**options).schema(schema).csv(path)
