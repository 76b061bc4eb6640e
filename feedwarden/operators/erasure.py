"""Erasing records from a feed's published outputs, on a person's request for example.

A record goes when one of its cells ends with a given text. One pass finds the outputs that
hold such records, and only these are written again, without them. What earlier runs have
moved aside, to ``<clean root>.replaced``, is treated in the same way.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.contracts import Contract, load_contracts
from feedwarden.operators.publish import THREADS, Destinations, ReconcileError
from feedwarden.session import checkpoint_root, fresh_folder, stage
from feedwarden.sinks import files
from feedwarden.sinks.writers import CSV_OPTIONS, ERROR_COLUMN
from feedwarden.sources.files import decoded_file_path, escape_glob, relative_paths


def _folded(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def holds(contract: Contract, ending: str) -> Column:
    """Whether any cell ends with ``ending``, trailing spaces and the case of A-Z aside."""
    found = F.lit(False)
    for c in contract.columns:
        cell = _folded(F.rtrim(F.col(f"`{c.out_name}`").cast("string")))
        found = found | F.coalesce(cell.endswith(_folded(F.lit(ending))), F.lit(False))
    return found


class _Outputs:
    """One kind of a feed's outputs under a root, each a folder of parts."""

    def __init__(self, spark: SparkSession, root: str, above: str, contract: Contract, kind: str):
        self.spark, self.root, self.kind = spark, root.rstrip("/"), kind
        clean = kind == "clean"
        self.schema = contract.typed_ddl() if clean else f"{contract.string_ddl()}, `{ERROR_COLUMN}` string"
        self.options = {} if clean else CSV_OPTIONS
        self.format = "parquet" if clean else "csv"
        self.folders = f"{escape_glob(self.root)}/{above}/{escape_glob(contract.feed)}"
        self.names = r"/[^/]+\.parquet$" if clean else r"/bad/[^/]+\.bad$"

    def _reader(self):
        return self.spark.read.format(self.format).options(**self.options).schema(self.schema)

    def rows(self) -> DataFrame:
        """All records with their output's ``path`` below the root."""
        path = relative_paths(self.spark, self.root, F.regexp_replace(decoded_file_path(), "/[^/]*$", ""))
        glob = "*.parquet" if self.format == "parquet" else "*.csv"
        found = (self._reader().option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
                 .load(self.folders))
        return found.select("*", path.alias("path")).where(F.col("path").rlike(self.names))

    def counts(self, hit: Column) -> DataFrame:
        if not files.matches(self.spark, self.folders):
            return self.spark.createDataFrame([], "path string, rows bigint, hits bigint")
        return stage(self.rows().groupBy("path").agg(
            F.count("*").alias("rows"), F.count_if(hit).alias("hits")), "erasure-counts")

    def rewrite(self, counts: DataFrame, hit: Column, outputs: Destinations | None) -> None:
        """Write the outputs that hold a hit again; those left empty are withdrawn."""
        changed = stage(counts.where("hits > 0").withColumn("output", F.monotonically_increasing_id()), "changed-outputs")
        kept = fresh_folder(checkpoint_root(self.spark), "kept-records")
        columns = [F.col(f"`{c}`") for c in self._reader().load(self.folders).columns] if not changed.isEmpty() else []
        if not columns:
            return
        (self.rows().where(~hit).join(changed.select("path", "output"), "path").select(*columns, "output")
         .repartition("output").write.format(self.format).options(**self.options).partitionBy("output").save(kept))

        def one(row) -> None:
            part = f"{kept}/output={row['output']}"
            left = row["rows"] > row["hits"]
            records = self._reader().load(part) if left else self.spark.createDataFrame([], self.schema)
            # Overwriting removes the old files, and with them what is erased.
            records.write.mode("overwrite").format(self.format).options(**self.options).save(f"{self.root}/{row['path']}")
            if not left and outputs:
                outputs.withdraw(row["path"])

        rows = changed.toLocalIterator()
        with ThreadPoolExecutor(THREADS) as pool:
            while some := list(islice(rows, 100 * THREADS)):
                list(pool.map(one, some))


def erase_records(spark: SparkSession, clean_root: str, contract_docs: DataFrame, report: DataFrame, feed: str,
                  ending: str) -> DataFrame:
    """Erase all published records of ``feed`` with a cell that ends with ``ending``.

    ``report`` is that of the run that published them. Returns, for each published delivery,
    ``upload_id`` and how many records were erased from its clean and reject outputs and how
    many are left there: ``erased_valid``, ``erased_rejected``, ``kept_valid`` and
    ``kept_rejected``. Other outputs and other records stay as they are. It fails when
    erased and kept records do not add up to those before.
    """
    contract = load_contracts(contract_docs)[feed]
    hit, root = holds(contract, ending), clean_root.rstrip("/")
    out = report.where("published").select("upload_id", "clean_path", "reject_path")
    for kind, path, name in (("clean", "clean_path", "valid"), ("rejects", "reject_path", "rejected")):
        aside = _Outputs(spark, f"{root}.replaced", "*/*", contract, kind)
        aside.rewrite(aside.counts(hit), hit, None)
        outputs = _Outputs(spark, root, "*", contract, kind)
        before = outputs.counts(hit)
        outputs.rewrite(before, hit, Destinations(spark, root))
        after = outputs.counts(hit).select("path", F.col("rows").alias("kept"), F.col("hits").alias("missed"))
        checked = stage(before.join(after, "path", "left").na.fill(0, ["kept", "missed"]), "erased")
        if bad := checked.where("missed > 0 or hits + kept != rows").count():
            raise ReconcileError(f"{bad} outputs do not hold what should be left of them", checked)
        out = out.join(checked.select(F.col("path").alias(path), F.col("hits").alias(f"erased_{name}"),
                                      F.col("kept").alias(f"kept_{name}")), path, "left")
    counts = ["erased_valid", "erased_rejected", "kept_valid", "kept_rejected"]
    return out.select("upload_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
