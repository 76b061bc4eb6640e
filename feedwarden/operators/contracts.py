"""Feed contracts: read every contract file, explode its columns, name its problems and
compile the valid ones.

A contract file is stored at ``schemas/NAME.schema.json`` and describes feed NAME:
its ``feed_name``, two datetime formats and an array ``schema`` of columns, each with
``name``, zero-based ``position``, ``type`` (``str int float double datetime``) and
``is_nullable`` (a column is required only when it is the integer 0).

The contract table is tiny (one row per file), so the compiled contracts are the only
thing, besides per-file summaries, that a job collects to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.cells import DDL_TYPES, SPARK_TYPES

CONTRACT_SCHEMA = (
    "feed_name STRING, datetime_py_format STRING, datetime_spark_format STRING, "
    "schema ARRAY<STRUCT<name: STRING, position: INT, type: STRING, is_nullable: INT>>"
)

# doc_path of a contract file; group 1 is the feed it is filed under.
CONTRACT_PATH = r"^schemas/([^/]+)\.schema\.json$"

REQUIRED_KEYS = ["feed_name", "datetime_py_format", "datetime_spark_format", "schema"]

SUPPORTED_TYPES = list(SPARK_TYPES)


def _type_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def out_name(name: Column) -> Column:
    """Output column name: every space becomes an underscore, nothing else changes."""
    return F.replace(name, F.lit(" "), F.lit("_"))


def parsed_docs(contract_docs: DataFrame, *kept: str) -> DataFrame:
    """Contract files with their parsed body and readability, and the columns ``kept``;
    other docs are dropped."""
    docs = contract_docs.where(F.col("doc_path").rlike(CONTRACT_PATH))
    keys = F.json_object_keys("body")
    doc = F.from_json("body", CONTRACT_SCHEMA)
    readable = keys.isNotNull()
    for k in REQUIRED_KEYS:
        readable = readable & F.coalesce(F.array_contains(keys, k), F.lit(False))
    readable = readable & doc["schema"].isNotNull()
    return docs.select(
        "doc_path",
        F.regexp_extract("doc_path", CONTRACT_PATH, 1).alias("feed"),
        F.coalesce(readable, F.lit(False)).alias("readable"),
        doc.alias("doc"), *kept,
    )


def contract_scan(contract_docs: DataFrame) -> DataFrame:
    """One row per contract file with its header fields, null when unreadable."""
    p = parsed_docs(contract_docs)
    r = F.col("readable")
    return p.select(
        "doc_path", "feed", "readable",
        F.when(r, F.col("doc.feed_name")).alias("feed_name"),
        F.when(r, F.col("doc.datetime_py_format")).alias("datetime_py_format"),
        F.when(r, F.col("doc.datetime_spark_format")).alias("datetime_spark_format"),
        F.when(r, F.size("doc.schema")).cast("int").alias("n_columns"),
    )


def contract_columns(contract_docs: DataFrame) -> DataFrame:
    """One row per declared column of every readable contract file, valid or not."""
    p = parsed_docs(contract_docs).where("readable")
    cols = p.select("feed", F.inline("doc.schema"))
    return cols.select(
        "feed", "position", "name",
        out_name(F.col("name")).alias("out_name"),
        "type", "is_nullable",
        F.coalesce(F.col("is_nullable") == 0, F.lit(False)).alias("required"),
        F.try_element_at(_type_map(SPARK_TYPES), F.col("type")).alias("spark_type"),
    )


def _problems(p: DataFrame) -> DataFrame:
    """Adds ``problems``: an array of (problem, detail) structs, empty for a valid file."""
    schema = F.col("doc.schema")
    n = F.size(schema)
    positions = F.transform(schema, lambda e: e["position"])
    names = F.transform(schema, lambda e: out_name(e["name"]))
    bad_types = F.filter(F.transform(schema, lambda e: e["type"]),
                         lambda t: ~F.coalesce(t.isin(SUPPORTED_TYPES), F.lit(False)))
    positions_ok = (F.size(F.array_distinct(positions)) == n) & F.forall(
        positions, lambda x: x.isNotNull() & (x >= 0) & (x < n))
    repeated = F.filter(
        F.array_distinct(names),
        lambda nm: F.size(F.filter(names, lambda o: o == nm)) > 1)

    def problem(name: str, detail: Column) -> Column:
        return F.struct(F.lit(name).alias("problem"), detail.alias("detail"))

    readable = F.col("readable")
    mismatch = ~F.col("doc.feed_name").eqNullSafe(F.col("feed"))
    candidates = F.array(
        F.when(~readable, problem("unreadable", F.lit("body is not a readable contract"))),
        F.when(readable & mismatch, problem(
            "feed_name_mismatch",
            F.concat(F.lit("feed_name "), F.coalesce(F.col("doc.feed_name"), F.lit("null")),
                     F.lit(" filed under "), F.col("feed")))),
        F.when(readable & (F.size(bad_types) > 0), problem(
            "unsupported_type",
            F.concat(F.lit("types: "),
                     F.array_join(bad_types, ", ", "null")))),
        F.when(readable & ~F.coalesce(positions_ok, F.lit(False)), problem(
            "bad_positions",
            F.concat(F.lit("positions: "),
                     F.array_join(F.transform(positions, lambda x: x.cast("string")),
                                  ", ", "null")))),
        F.when(readable & (F.size(repeated) > 0), problem(
            "duplicate_names",
            F.concat(F.lit("names: "), F.array_join(repeated, ", ", "null")))),
    )
    return p.withColumn("problems", F.filter(candidates, lambda x: x.isNotNull()))


def contract_check(contract_docs: DataFrame) -> DataFrame:
    """One row per contract file and problem; valid files give no row."""
    p = _problems(parsed_docs(contract_docs))
    return p.select("doc_path", "feed", F.inline("problems"))


def valid_contract_docs(contract_docs: DataFrame) -> DataFrame:
    """Valid contract files with their columns sorted by position."""
    p = _problems(parsed_docs(contract_docs)).where("readable AND size(problems) = 0")
    sorted_cols = F.sort_array(F.transform(
        F.col("doc.schema"),
        lambda e: F.struct(
            e["position"].alias("position"), e["name"].alias("name"),
            out_name(e["name"]).alias("out_name"), e["type"].alias("type"),
            F.coalesce(e["is_nullable"] == 0, F.lit(False)).alias("required"))))
    return p.select("feed", F.col("doc.datetime_spark_format").alias("datetime_spark_format"),
                    sorted_cols.alias("columns"))


def contract_summary(contract_docs: DataFrame) -> DataFrame:
    """One row per feed with a valid contract, ready for validating deliveries."""
    v = valid_contract_docs(contract_docs)
    cols = F.col("columns")
    return v.select(
        "feed",
        F.array_join(F.transform(cols, lambda c: c["name"]), ",").alias("expected_header"),
        F.transform(F.filter(cols, lambda c: c["required"]), lambda c: c["name"])
        .alias("required_columns"),
        F.transform(cols, lambda c: c["type"]).alias("types"),
        F.transform(cols, lambda c: c["out_name"]).alias("out_names"),
        F.array_join(F.transform(cols, lambda c: F.concat(
            c["out_name"], F.lit(" "), F.try_element_at(_type_map(DDL_TYPES), c["type"]))),
            ", ").alias("typed_schema"),
        "datetime_spark_format",
    )


# ------------------------------------------------------------ driver-side model


@dataclass(frozen=True)
class ColumnSpec:
    position: int
    name: str
    out_name: str
    type: str
    required: bool


@dataclass(frozen=True)
class Contract:
    feed: str
    datetime_format: str
    columns: tuple[ColumnSpec, ...]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def typed_ddl(self) -> str:
        return ", ".join(f"`{c.out_name}` {DDL_TYPES[c.type]}" for c in self.columns)

    def string_ddl(self) -> str:
        return ", ".join(f"`{c.out_name}` STRING" for c in self.columns)


def load_contracts(contract_docs: DataFrame) -> dict[str, Contract]:
    """Compile every valid contract, keyed by the feed it is filed under."""
    out = {}
    for row in valid_contract_docs(contract_docs).collect():
        cols = tuple(ColumnSpec(c["position"], c["name"], c["out_name"], c["type"],
                                c["required"]) for c in row["columns"])
        out[row["feed"]] = Contract(row["feed"], row["datetime_spark_format"], cols)
    return out


def fixed_contract(feed: str, datetime_format: str,
                   columns: list[tuple[str, str, bool]]) -> Contract:
    """A contract declared in code: (name, type, required) per column, in order."""
    specs = tuple(ColumnSpec(i, name, name.replace(" ", "_"), type_word, required)
                  for i, (name, type_word, required) in enumerate(columns))
    return Contract(feed, datetime_format, specs)
