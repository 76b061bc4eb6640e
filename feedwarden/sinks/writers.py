"""Writers and readers of text outputs: CSV rejects with reasons, a single named CSV file,
and headerless text parts.

Every writer uses Spark's own commit protocol and overwrite semantics, so a destination
is replaced as a whole and a failed task never leaves partial data visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.sinks import files

ERROR_COLUMN = "CLEAN_VALIDATION_ERROR"

# Options shared by the reject writer and its reader: cells are kept exactly (no
# trimming), quotes are escaped with a backslash and records end with "\n" only.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def read_rejects(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """Reject CSV files read back as strings with the given header columns."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(paths)


def write_named_csv(df: DataFrame, folder: str, name: str, header: bool = True) -> str:
    """Write ``df`` as exactly one CSV file ``folder/name``; returns its path.

    Spark writes one part into a new temporary folder inside ``folder``. The part is then
    renamed to ``name``, over an earlier export of that name, and the temporary folder,
    which this call made, is removed.
    """
    spark = df.sparkSession
    tmp, target = f"{folder.rstrip('/')}/_tmp-{uuid.uuid4().hex}", f"{folder.rstrip('/')}/{name}"
    try:
        df.repartition(1).write.options(**CSV_OPTIONS | {"header": str(header).lower()}).csv(tmp)
        parts = [n for n in files.list_names(spark, tmp) if n.startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {tmp}, found {len(parts)}")
        files.replace(spark, f"{tmp}/{parts[0]}", target)
    finally:
        if files.exists(spark, tmp):
            files.remove_own(spark, tmp)
    return target


def write_text_lines(lines: DataFrame, folder: str) -> None:
    """One string column written as headerless text parts, in parallel."""
    lines.write.mode("overwrite").option("lineSep", "\n").text(folder)
