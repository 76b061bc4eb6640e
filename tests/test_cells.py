"""Cell splitting and type checks, compared with a plain-Python statement of the rules."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from feedwarden.functions.cells import clean_line, passes, shape, split_cells, typed_value


def split_reference(text: str) -> list[str | None]:
    """The cell rules written as a loop: quoted cells run to an unescaped quote."""
    cells, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j = i + 1
            while j < n and not (text[j] == '"' and text[j - 1] != "\\"):
                j += 1
            end = text.find(",", j + 1 if j < n else j)
            end = n if end < 0 else end
            inner = text[i + 1:j]
            rest = text[j + 1:end] if j < n else ""
            raw = text[i:end]
            value = None if raw == '""' else (inner + rest).replace('\\"', '"')
            cells.append(value)
        else:
            end = text.find(",", i)
            end = n if end < 0 else end
            raw = text[i:end]
            cells.append(None if raw == "" else raw)
        if end >= n:
            return cells
        i = end + 1


LINES = [
    "a,b,c",
    "a,,c",
    ",",
    "",
    '"x, y",z',
    '"say \\"hi\\"",2',
    '"",x',
    '"open,quote',
    "trailing,",
    " spaced , cells ",
    "ünïcödé,日本,😀",
]


def test_split_matches_reference(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = [r["cells"] for r in df.select(split_cells(F.col("line")).alias("cells")).collect()]
    assert got == [split_reference(s) for s in LINES]


def test_clean_line_drops_cr_and_bom_on_first_line_only(spark):
    rows = [(1, "﻿a,b\r"), (2, "﻿a,b\r"), (3, "a\r\r")]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    got = [r[0] for r in df.select(clean_line(F.col("line"), F.col("line_no"))).collect()]
    assert got == ["a,b", "﻿a,b", "a\r"]


INT_OK = re.compile(r"^[+-]?[0-9]+$")


def int_reference(s: str):
    t = s.strip(" ")
    if not INT_OK.match(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def test_int_check_matches_reference(spark):
    cells = ["1", "-2", "+3", " 4 ", "007", "1.0", "1e3", "abc", "", "2147483647",
             "2147483648", "-2147483648", "٣", "12a"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(typed_value(F.col("c"), "int", "")).collect()]
    assert got == [int_reference(c) for c in cells]


def test_double_check_accepts_spark_layouts(spark):
    cells = ["1.5", "-.5", "1e3", "NaN", "inf", "-Infinity", "1.2.3", "abc", "0x10", " 2 "]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(passes(F.col("c"), "double", "")).collect()]
    assert got == [True, True, True, True, True, True, False, False, False, True]


def test_datetime_check_is_strict(spark):
    fmt = "yyyy-MM-dd HH:mm:ss"
    cells = ["2024-01-02 03:04:05", "2024-13-02 03:04:05", "2024-01-02", "2024-02-30 00:00:00",
             "2024-01-02 03:04:05 extra"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(passes(F.col("c"), "datetime", fmt)).collect()]
    assert got == [True, False, False, False, False]


def test_shape_maps_digits_and_letters(spark):
    df = spark.createDataFrame([("AB-12 x.9",), ("日本1",)], "c string")
    got = [r[0] for r in df.select(shape(F.col("c"))).collect()]
    assert got == ["aa-99 a.9", "aa9"]
