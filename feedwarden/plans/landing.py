"""Landing-zone jobs over the upload listing and the raw lines: lineage, destinations,
re-deliveries, lateness, line hygiene, volume and freshness per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.functions.cells import clean_line, is_blank
from feedwarden.operators import uploads as U
from feedwarden.operators.contracts import parsed_docs, valid_contract_docs
from feedwarden.operators.records import first_records, line_stats, record_texts, records
from feedwarden.operators.validation import Validation
from feedwarden.plans.records import record_key
from feedwarden.sources.tables import landing_zone, read_table


# The same results stated in SQL over the tables (DuckDB dialect), to check the jobs.
PATH_LINEAGE_SQL = """
SELECT upload_id,
       len(s) >= 6 AS well_formed,
       CASE WHEN len(s) >= 6 THEN s[1] END AS source,
       CASE WHEN len(s) >= 6 THEN s[2] END AS feed,
       CASE WHEN len(s) >= 6 THEN s[3] END AS year,
       CASE WHEN len(s) >= 6 THEN s[4] END AS month,
       CASE WHEN len(s) >= 6 THEN s[5] END AS day,
       CASE WHEN len(s) >= 6 THEN s[len(s)] END AS file_name,
       CASE WHEN len(s) >= 6 THEN split_part(s[len(s)], '.', 1) END AS stem
FROM (SELECT upload_id, string_split(file_path, '/') AS s FROM uploads)
"""

ROUTE_OUTPUTS_SQL = """
SELECT upload_id,
       concat_ws('/', s[1], s[2], s[3], s[4], s[5], split_part(s[len(s)], '.', 1) || '.parquet')
         AS clean_path,
       concat_ws('/', s[1], s[2], s[3], s[4], s[5], 'bad', s[len(s)] || '.bad') AS reject_path
FROM (SELECT upload_id, string_split(file_path, '/') AS s FROM uploads)
WHERE len(s) >= 6
"""

LINE_HYGIENE_SQL = """
SELECT u.upload_id,
       coalesce(count(l.line), 0) AS lines,
       coalesce(count(*) FILTER (WHERE regexp_full_match(l.line, '[ \t]*\r?')), 0)
         AS blank_lines,
       coalesce(count(*) FILTER (WHERE suffix(l.line, chr(13))), 0) AS crlf_lines,
       coalesce(bool_or(l.line_no = 1 AND prefix(l.line, chr(65279))), false) AS bom,
       max(length(l.line))::INT AS max_line_chars
FROM uploads u LEFT JOIN upload_lines l USING (upload_id)
GROUP BY u.upload_id
"""


def path_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file's path split into source, feed, date parts, file name and stem."""
    return U.path_lineage(landing_zone(spark, folder).uploads)


def route_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and reject destinations of every well-formed landed file."""
    return U.route_outputs(landing_zone(spark, folder).uploads)


def destination_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean destinations that two or more current deliveries would share."""
    return U.destination_collisions(landing_zone(spark, folder).uploads)


def redelivered_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths landed more than once, with their versions and the current one."""
    return U.redelivered_paths(landing_zone(spark, folder).uploads)


def landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days between each file's path date and its landing."""
    return U.landing_lag(landing_zone(spark, folder).uploads)


def line_hygiene(spark: SparkSession, folder: str) -> DataFrame:
    """Blank lines, CRLF endings, byte-order marks and longest line per landed file."""
    z = landing_zone(spark, folder)
    s = z.uploads.select("upload_id").join(line_stats(z.upload_lines), "upload_id", "left")
    return s.select(
        "upload_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("lines", "blank_lines", "crlf_lines")],
        F.coalesce("bom", F.lit(False)).alias("bom"), "max_line_chars")


def _line_counts(upload_lines: DataFrame) -> DataFrame:
    return upload_lines.groupBy("upload_id").agg(F.count("*").alias("lines"))


def largest_deliveries(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` current deliveries with the most data records."""
    z = landing_zone(spark, folder)
    cur = U.with_current(z.uploads).where("current").select("upload_id", "file_path")
    firsts = first_records(record_texts(z.upload_lines)).select("upload_id", "n_records")
    d = (cur.join(firsts, "upload_id", "left").join(_line_counts(z.upload_lines), "upload_id", "left")
         .select("upload_id", "file_path",
                 F.greatest(F.coalesce(F.col("n_records") - 1, F.lit(0)), F.lit(0))
                 .cast("bigint").alias("data_records"),
                 F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))
    top = d.orderBy(F.col("data_records").desc(), F.col("upload_id")).limit(k)
    w = Window.orderBy(F.col("data_records").desc(), F.col("upload_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "upload_id",
                      "file_path", "data_records", "lines")


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Newest path date, last landing, volume and sources per delivered feed."""
    z = landing_zone(spark, folder)
    u = U.with_path_date(U.with_lineage(z.uploads)).where("well_formed")
    u = u.join(_line_counts(z.upload_lines), "upload_id", "left")
    return u.groupBy("feed").agg(
        F.count("*").alias("uploads"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.max("path_date").alias("latest_path_date"),
        F.max("landed_at").alias("last_landed"),
        F.sort_array(F.collect_set("source")).alias("sources"))


def missing_feed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days without a delivery between a contracted feed's first and last delivered day."""
    z = landing_zone(spark, folder)
    feeds = valid_contract_docs(z.contract_docs).select("feed")
    u = U.with_path_date(U.with_lineage(z.uploads)).where(
        "well_formed AND path_date IS NOT NULL")
    days = u.join(feeds, "feed", "left_semi").select(
        "feed", F.col("path_date").alias("day")).distinct()
    nxt = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    gaps = days.withColumn("next_day", nxt).where(F.datediff("next_day", "day") > 1)
    return gaps.select(
        "feed",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"),
        (F.datediff("next_day", "day") - 1).cast("int").alias("gap_length"))


def uncontracted_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files and lines landed per delivered feed that has no valid contract."""
    z = landing_zone(spark, folder)
    valid = valid_contract_docs(z.contract_docs).select("feed")
    filed = parsed_docs(z.contract_docs).select("feed").distinct().withColumn(
        "has_contract_file", F.lit(True))
    u = U.with_lineage(z.uploads).where("well_formed").join(valid, "feed", "left_anti")
    u = u.join(_line_counts(z.upload_lines), "upload_id", "left")
    g = u.groupBy("feed").agg(
        F.count("*").alias("uploads"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    g = g.join(filed, "feed", "left")
    return g.select("feed", F.coalesce("has_contract_file", F.lit(False)).alias("has_contract_file"),
                    "uploads", "lines", "first_landed", "last_landed")


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Records kept, added and removed between consecutive versions of a re-delivered path."""
    z = landing_zone(spark, folder)
    order = Window.partitionBy("file_path").orderBy("landed_at", "upload_id")
    versions = (z.uploads.withColumn("n", F.count("*").over(Window.partitionBy("file_path")))
                .where("n >= 2")
                .withColumn("previous_upload_id", F.lag("upload_id").over(order)))
    pairs = versions.where(F.col("previous_upload_id").isNotNull()).select(
        "file_path", "upload_id", "previous_upload_id")
    involved = versions.select("upload_id")
    lines = z.upload_lines.join(involved, "upload_id", "left_semi")
    header, recs = first_records(record_texts(lines)).select("upload_id", "header_line"), records(lines)
    data = recs.join(header, "upload_id").where(F.col("line_no") > F.col("header_line"))
    counts = data.groupBy("upload_id", record_key(F.col("cells")).alias("rkey")).agg(
        F.count("*").alias("c"))
    new = counts.join(pairs.select("upload_id"), "upload_id").withColumnRenamed("c", "c_new")
    old = (counts.withColumnRenamed("upload_id", "previous_upload_id")
           .join(pairs.select("upload_id", "previous_upload_id"), "previous_upload_id")
           .select("upload_id", "rkey", F.col("c").alias("c_old")))
    both = new.join(old, ["upload_id", "rkey"], "full")
    per = both.groupBy("upload_id").agg(
        F.sum(F.least(F.coalesce("c_new", F.lit(0)), F.coalesce("c_old", F.lit(0)))).alias("kept"),
        F.sum(F.coalesce("c_new", F.lit(0))).alias("n_new"),
        F.sum(F.coalesce("c_old", F.lit(0))).alias("n_old"))
    out = pairs.join(per, "upload_id", "left")
    kept = F.coalesce("kept", F.lit(0))
    return out.select(
        "file_path", "upload_id", "previous_upload_id", kept.cast("bigint").alias("kept"),
        (F.coalesce("n_new", F.lit(0)) - kept).cast("bigint").alias("added"),
        (F.coalesce("n_old", F.lit(0)) - kept).cast("bigint").alias("removed"))


def cross_delivery_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Data records that recur in other current deliveries of the same feed."""
    v = Validation(landing_zone(spark, folder))
    d = v.checked_records().where("current").select(
        "upload_id", "line_no", "feed", record_key(F.col("cells")).alias("rkey"))
    holders = d.select("feed", "rkey", "upload_id").distinct()
    shared = holders.groupBy("feed", "rkey").agg(
        F.count("*").alias("holders"), F.min("upload_id").alias("first_upload_id")
    ).where("holders >= 2")
    out = d.join(shared, ["feed", "rkey"])
    return out.select("upload_id", "line_no", "feed",
                      (F.col("holders") - 1).cast("bigint").alias("other_uploads"),
                      "first_upload_id")


# Delivered days that a day's volume is compared with, and how far it may be off.
USUAL_DAYS = 7
UNUSUAL_FACTOR = 2


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's data records per delivery day, against the median of its recent days."""
    z = landing_zone(spark, folder)
    files = (U.with_path_date(U.with_lineage(U.with_current(z.uploads)))
             .where("current and path_date is not null").select("upload_id", "feed", "path_date"))
    text = clean_line(F.col("line"), F.col("line_no"))
    counts = z.upload_lines.where(~is_blank(text)).groupBy("upload_id").agg(F.count("*").alias("n"))
    days = (files.join(counts, "upload_id", "left")
            .groupBy("feed", F.col("path_date").alias("day"))
            .agg(F.sum(F.greatest(F.coalesce("n", F.lit(0)) - 1, F.lit(0))).alias("data_records")))
    recent = Window.partitionBy("feed").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    seen = F.array_sort(F.collect_list("data_records").over(recent))
    n = F.size("seen")
    middle = (F.get("seen", F.floor((n - 1) / 2).cast("int")) + F.get("seen", F.floor(n / 2).cast("int"))) / 2
    usual = F.when(n > 0, middle)
    off = (F.col("data_records") * UNUSUAL_FACTOR < usual) | (F.col("data_records") > UNUSUAL_FACTOR * usual)
    return days.withColumn("seen", seen).select(
        "feed", "day", "data_records", usual.alias("usual_records"), off.alias("unusual"))


def capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each feed lands per month, from the stored blocks' sizes alone.

    Malformed paths count under an empty source and feed.
    """
    uploads = U.with_lineage(U.with_current(landing_zone(spark, folder).uploads))
    sizes = (read_table(spark, folder, "upload_blocks").distinct()
             .groupBy("upload_id").agg(F.sum("size_bytes").alias("size")))
    size = F.coalesce("size", F.lit(0))
    months = (uploads.join(sizes, "upload_id", "left")
              .groupBy(F.coalesce("source", F.lit("")).alias("source"), F.coalesce("feed", F.lit("")).alias("feed"),
                       F.to_date(F.date_trunc("month", "landed_at")).alias("month"))
              .agg(F.count("*").alias("files"), F.sum(size).alias("bytes"),
                   F.sum(F.when(F.col("current"), 0).otherwise(size)).alias("superseded_bytes"),
                   F.max(size).alias("largest_file_bytes")))
    so_far = Window.partitionBy("source", "feed").orderBy("month")
    return months.withColumn("total_bytes", F.sum("bytes").over(so_far))
