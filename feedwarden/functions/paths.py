"""Column expressions over delivery paths.

A delivery lands at ``<source>/<feed>/<yyyy>/<mm>/<dd>/<file>`` under the raw root.
Everything here is a pure column expression, so it runs inside whole-stage
codegen on any number of files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A path needs at least this many '/'-separated segments to name a delivery.
MIN_SEGMENTS = 6


def path_segments(path: Column) -> Column:
    return F.split(path, "/")


def well_formed(path: Column) -> Column:
    return F.size(path_segments(path)) >= MIN_SEGMENTS


def path_parts(path: Column) -> dict[str, Column]:
    """Source, feed, year, month, day, file name and stem of a path, null when malformed.

    Segments are kept exactly as written: no trimming, case kept, no decoding.
    The file name is the last segment, so an extra folder before it is ignored,
    and the stem ends at the file name's first dot.
    """
    seg = path_segments(path)
    ok = well_formed(path)

    def part(expr: Column) -> Column:
        return F.when(ok, expr)

    file_name = F.element_at(seg, -1)
    return {
        "source": part(F.get(seg, 0)),
        "feed": part(F.get(seg, 1)),
        "year": part(F.get(seg, 2)),
        "month": part(F.get(seg, 3)),
        "day": part(F.get(seg, 4)),
        "file_name": part(file_name),
        "stem": part(F.substring_index(file_name, ".", 1)),
    }


def path_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date the path names, or null when the parts form no real date."""
    text = F.concat_ws("-", year, month, day)
    digits = year.rlike(r"^[0-9]{4}\z") & month.rlike(r"^[0-9]{1,2}\z") & day.rlike(r"^[0-9]{1,2}\z")
    return F.when(digits, F.try_to_date(text, "yyyy-M-d"))


def clean_destination(source: Column, feed: Column, year: Column, month: Column,
                      day: Column, stem: Column) -> Column:
    """Relative folder of a delivery's typed clean output: ``.../<stem>.parquet``."""
    return F.concat_ws("/", source, feed, year, month, day, F.concat(stem, F.lit(".parquet")))


def reject_destination(source: Column, feed: Column, year: Column, month: Column,
                       day: Column, file_name: Column) -> Column:
    """Relative folder of a delivery's rejects: ``.../bad/<file>.bad``."""
    return F.concat_ws("/", source, feed, year, month, day, F.lit("bad"),
                       F.concat(file_name, F.lit(".bad")))
