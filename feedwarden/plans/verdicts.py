"""File-level jobs: header reports, row counts, verdicts and their roll-ups.

Every job builds one per-upload plan (path parts, current version, contract, header)
from a single grouped pass over the lines, then aggregates per-upload rows, which are
few compared with the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.validation import VERDICTS, Validation
from feedwarden.plans.records import validation


def _with_header_fields(plan: DataFrame) -> DataFrame:
    hdr = F.col("header_cells")
    return plan.select(
        "*",
        F.array_join("expected", ",").alias("expected_header"),
        F.when(hdr.isNull(), F.lit(0)).otherwise(F.size(hdr)).cast("int").alias("n_cells"))


def _contracted(v: Validation) -> DataFrame:
    """Uploads with a well-formed path whose feed has a valid contract."""
    return _with_header_fields(v.plan.where("well_formed AND width IS NOT NULL"))


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each contracted file's first record against its feed's expected header."""
    h = _contracted(validation(spark, folder))
    return h.select("upload_id", "feed", "expected_header",
                    F.col("header_cells").alias("actual_cells"), "n_cells", "header_ok")


def header_mismatch_detail(spark: SparkSession, folder: str) -> DataFrame:
    """First differing position of each failed header, with both values."""
    h = _contracted(validation(spark, folder)).where("NOT header_ok")
    e, a, n, w = F.col("expected"), F.col("header_cells"), F.col("n_cells"), F.col("width")
    idx = F.sequence(F.lit(0), F.greatest(w, n) - 1)
    differs = F.filter(idx, lambda i: (i >= w) | (i >= n) | ~F.get(e, i).eqNullSafe(F.get(a, i)))
    pos = F.coalesce(F.array_min(differs), F.lit(0))
    return h.withColumn("position", pos.cast("int")).select(
        "upload_id", "position",
        F.get(e, F.col("position")).alias("expected_name"),
        F.get(a, F.col("position")).alias("actual_cell"),
        w.cast("int").alias("expected_count"), n.alias("actual_count"))


def header_drift_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """How each failed header with at least one record drifted from the contract."""
    h = _contracted(validation(spark, folder)).where("NOT header_ok AND n_records > 0")
    e, a, n, w = F.col("expected"), F.col("header_cells"), F.col("n_cells"), F.col("width")

    def same(x, y):
        return F.coalesce(x == y, F.lit(False)) & F.forall(x, lambda c: c.isNotNull())

    kind = (F.when((n > w) & same(F.slice(a, 1, w), e), "extra")
            .when((n < w) & same(a, F.slice(e, 1, n)), "missing")
            .when((n == 1) & F.coalesce(F.get(a, 0) == F.array_join(e, ","), F.lit(False)),
                  "single_cell")
            .when((n == w) & same(F.transform(a, F.lower), F.transform(e, F.lower)), "case")
            .when((n == w) & same(F.transform(a, F.trim), F.transform(e, F.trim)), "spaces")
            .when((n == w) & same(F.array_sort(a), F.array_sort(e)), "order")
            .otherwise("other"))
    return h.select("upload_id", "feed", kind.alias("kind"))


def contract_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of what feeds deliver their contracts check, one row per feed and header cell.

    Over the headers of current, contracted files that hold a record: ``named`` says
    whether the contract declares the cell as a column name (at any position), ``files``
    counts the files whose header holds it, and ``named_share`` is the feed's share of
    delivered header cells that the contract names. Unnamed cells are the columns that
    arrive unchecked. Cells are counted per file and position, so the only rows that
    travel are per-upload header cells, never data records.
    """
    v = validation(spark, folder)
    h = v.plan.where("current AND well_formed AND width IS NOT NULL AND n_records > 0")
    cells = h.select("feed", "upload_id", "expected",
                     F.posexplode("header_cells").alias("pos", "header_cell"))
    named = F.coalesce(F.array_contains("expected", F.col("header_cell")), F.lit(False))
    cells = cells.select("feed", "upload_id", "header_cell", named.alias("named"))
    per_feed = cells.groupBy("feed").agg(
        F.count_distinct("upload_id").alias("feed_files"),
        (F.count_if("named") / F.count("*")).alias("named_share"))
    per_cell = cells.groupBy("feed", "header_cell").agg(
        F.bool_or("named").alias("named"),
        F.count_distinct("upload_id").alias("files"))
    return per_cell.join(per_feed, "feed").select(
        "feed", "header_cell", "named", F.col("files").cast("bigint").alias("files"),
        F.col("feed_files").cast("bigint").alias("feed_files"),
        F.col("named_share").cast("double").alias("named_share"))


def publish_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload that publishes to each clean destination over time, and which stands.

    An upload publishes when its path, contract and header check out, superseded versions
    included: a re-run replaces the destination's output each time. Per destination the
    last one by landing (then upload id) stands, unless several current files claim the
    destination: a run refuses them all. ``versions`` counts the destination's
    publishing uploads, so reloads and distinct paths sharing one destination stand out.
    The standing upload comes from one aggregate per destination, combined map-side, and
    is joined back, so a destination with very many uploads is never ranked in one task.
    """
    v = validation(spark, folder)
    pub = v.plan.where("status = 'checked'").select(
        "clean_path", "upload_id", "file_path", "feed", "landed_at", "current")
    last = pub.groupBy("clean_path").agg(
        F.max_by("upload_id", F.struct("landed_at", "upload_id")).alias("standing_id"),
        F.count("*").alias("versions"),
        F.count_distinct("file_path").alias("paths"))
    claims = v.plan.where("current").groupBy("clean_path").agg(F.count("*").alias("claims"))
    return pub.join(last, "clean_path").join(claims, "clean_path").select(
        "clean_path", "upload_id", "file_path", "feed", "landed_at", "current",
        ((F.col("upload_id") == F.col("standing_id")) & (F.col("claims") == 1)).alias("stands"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("paths").cast("bigint").alias("paths"))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data, valid and rejected rows of every checked upload."""
    return validation(spark, folder).row_counts()


def feed_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and row counts of every landed file."""
    v = validation(spark, folder).verdicts()
    return v.select("upload_id", "current", "verdict", "data_rows", "valid_rows",
                    "rejected_rows")


def _current_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return validation(spark, folder).verdicts().where("current")


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Files and row totals per verdict over the current uploads, plus an 'all' row."""
    v = _current_verdicts(spark, folder)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("data_rows", "valid_rows", "rejected_rows")]
    per = v.groupBy("verdict").agg(F.count("*").alias("files"), *sums)
    names = spark.createDataFrame([(x,) for x in VERDICTS], "verdict string")
    full = names.join(per, "verdict", "left").select(
        "verdict", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                     for c in ("files", "data_rows", "valid_rows", "rejected_rows")])
    total = full.agg(F.lit("all").alias("verdict"),
                     *[F.sum(c).cast("bigint").alias(c)
                       for c in ("files", "data_rows", "valid_rows", "rejected_rows")])
    return full.unionByName(total)


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def quality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Checked current uploads rolled up by source and feed, with subtotals."""
    v = _current_verdicts(spark, folder).where(F.col("verdict").isin("passed", "bad_rows"))
    g = v.rollup("source", "feed").agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("files"),
        F.sum("data_rows").cast("bigint").alias("data_rows"),
        F.sum("rejected_rows").cast("bigint").alias("rejected_rows"))
    level = F.when(F.col("gid") == 0, "feed").when(F.col("gid") == 1, "source").otherwise("all")
    return g.select(level.alias("level"), "source", "feed", "files", "data_rows",
                    "rejected_rows", _rate("rejected_rows", "data_rows").alias("reject_rate"))


def daily_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bad headers and rows per contracted feed and path day (current uploads)."""
    v = _current_verdicts(spark, folder).where(
        "well_formed AND width IS NOT NULL AND path_date IS NOT NULL")
    g = v.groupBy("feed", F.col("path_date").alias("day")).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("verdict") == "bad_header").alias("bad_headers"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("data_rows", "valid_rows", "rejected_rows")])
    return g.select("feed", "day", "files", "bad_headers", "data_rows", "valid_rows",
                    "rejected_rows", _rate("rejected_rows", "data_rows").alias("reject_rate"))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected current rows per feed and message, with the column and reason split out."""
    a = validation(spark, folder).annotated().where("current AND errors != ''")
    m = a.select("feed", "upload_id", F.explode(F.split("errors", r"\|")).alias("message"))
    g = m.groupBy("feed", "message").agg(
        F.count("*").alias("rows"), F.countDistinct("upload_id").alias("uploads"))
    pattern = r"^(.*) (is null|is not [a-z]+)$"
    return g.select("feed", "message",
                    F.regexp_extract("message", pattern, 1).alias("column_name"),
                    F.regexp_extract("message", pattern, 2).alias("reason"),
                    "rows", "uploads")


def failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Why each current delivery failed: its expected and actual header, or the number of
    its bad rows and every distinct reason."""
    v = validation(spark, folder)
    reasons = (v.annotated().where("current and errors != ''")
               .select("upload_id", F.explode(F.split("errors", r"\|")).alias("reason"))
               .groupBy("upload_id").agg(F.sort_array(F.collect_set("reason")).alias("reasons")))
    bad_header, bad_rows = F.col("verdict") == "bad_header", F.col("verdict") == "bad_rows"
    return (v.verdicts().where("current and verdict != 'passed'").join(reasons, "upload_id", "left").select(
        "upload_id", "file_path", "verdict",
        F.when(bad_header, F.size("expected")).alias("expected_columns"),
        F.when(bad_header, F.coalesce(F.array_size("header_cells"), F.lit(0))).alias("actual_columns"),
        F.when(bad_header, F.col("expected")).alias("expected_header"),
        F.when(bad_header, F.col("header_cells")).alias("actual_header"),
        F.when(bad_rows, F.col("rejected_rows")).alias("rejected_rows"),
        F.when(bad_rows, F.col("reasons")).alias("reasons")))
