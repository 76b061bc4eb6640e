"""Column expressions that turn one physical line of a delivered CSV file into cells
and test each cell against its contract type.

The dialect is the default one of Spark's CSV reader, written out as rules so it can
run on a table of lines as well as on files read as text:

* one trailing carriage return is dropped, and a byte-order mark on line 1;
* lines that are empty or hold only spaces and tabs are no records;
* cells are split on ``,``; a cell that begins with ``"`` runs to the next ``"`` that
  is not preceded by ``\\``, and inside it ``\\"`` stands for ``"``;
* an empty cell and ``""`` are null; nothing is trimmed.

Everything is a built-in expression, so it stays in the JVM and inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell: a quoted cell (to the first unescaped quote, or the end of the line) plus
# anything up to the next comma, or a run of non-commas. Every cell follows a comma, as one
# is put before the line, so empty cells are kept. Possessive
# quantifiers consume whole runs at once, so cells of many kilobytes do not recurse
# once per character in the JVM's regex engine.
CELL_PATTERN = r',("(?:[^"]++|(?<=\\)")*+(?:(?<!\\)"|\z)[^,]*+|[^,]*+)'

# Opening quote, quoted content, closing unescaped quote.
QUOTED_PATTERN = r'^"((?:[^"]++|(?<=\\)")*+)(?:(?<!\\)"|\z)'

BLANK_PATTERN = r"^[ \t]*\z"

# Numeric layouts accepted by the checks, tested after trimming spaces.
INT_PATTERN = r"^[+-]?[0-9]+\z"
REAL_PATTERN = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\z|^nan\z"

BOM = "\ufeff"


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without one trailing carriage return and, on line 1, a byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK_PATTERN)


def unquote(raw: Column) -> Column:
    """Value of one raw cell: null for an empty or ``""`` cell, quotes removed otherwise."""
    quoted = F.regexp_replace(
        F.regexp_replace(raw, QUOTED_PATTERN, "$1"), r'\\"', '"')
    return (F.when((raw == "") | (raw == '""'), F.lit(None).cast("string"))
            .when(raw.startswith('"'), quoted)
            .otherwise(raw))


def split_cells(text: Column) -> Column:
    """The cells of a record, as an array of strings with null elements for null cells."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CELL_PATTERN), 1)
    return F.transform(raw, unquote)


def cell_at(cells: Column, position: int) -> Column:
    """Cell at a zero-based position; null past the end, which pads short records."""
    return F.get(cells, position)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often ``use`` names it.

    Spark repeats an expression wherever a function over an array's elements names it.
    """
    return F.get(F.transform(F.array(value), use), 0)


# ---------------------------------------------------------------- type checks


def int_value(cell: Column) -> Column:
    t = F.trim(cell)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def float_value(cell: Column) -> Column:
    t = F.trim(cell)
    return F.when(t.rlike(REAL_PATTERN), t.try_cast("float"))


def double_value(cell: Column) -> Column:
    t = F.trim(cell)
    return F.when(t.rlike(REAL_PATTERN), t.try_cast("double"))


def datetime_value(cell: Column, fmt: str) -> Column:
    """Strict parse in the feed's layout; the session time zone must be UTC."""
    return F.try_to_timestamp(cell, F.lit(fmt))


SPARK_TYPES = {"str": "string", "int": "int", "float": "float", "double": "double",
               "datetime": "timestamp"}

DDL_TYPES = {"str": "STRING", "int": "INT", "float": "FLOAT", "double": "DOUBLE",
             "datetime": "TIMESTAMP"}


def typed_value(cell: Column, type_word: str, fmt: str) -> Column:
    """The contract value of a cell: null when the cell is null or fails its check."""
    if type_word == "int":
        return int_value(cell)
    if type_word == "float":
        return float_value(cell)
    if type_word == "double":
        return double_value(cell)
    if type_word == "datetime":
        return datetime_value(cell, fmt)
    return cell


def passes(cell: Column, type_word: str, fmt: str) -> Column:
    """True when a non-null cell passes the check of its type; strings always pass."""
    if type_word == "str":
        return F.lit(True)
    return typed_value(cell, type_word, fmt).isNotNull()


def shape(cell: Column) -> Column:
    """Digits become 9 and letters a; every other character stays."""
    return F.regexp_replace(F.regexp_replace(cell, r"\p{Nd}", "9"),
                            r"[\p{Lu}\p{Ll}\p{Lt}\p{Lm}\p{Lo}]", "a")
