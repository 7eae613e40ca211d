"""File and catalog readers for landed data.

Readers declare schemas where the data has one, so no job pays for schema inference
on large inputs; ``scan_csv_inferred`` exists for small headered extracts only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "|",
                   null_value: str = "\\N") -> DataFrame:
    """Headerless delimited text read with a declared schema and no quoting.

    Text is kept as it is, blanks and empty fields included.  Cells that do not parse to
    their column type, and missing ones, read as null.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    cells = F.split("value", _regex_quote(sep), -1)
    return spark.read.text(path).select(*[
        F.nullif(F.get(cells, i), F.lit(null_value)).try_cast(f.dataType).alias(f.name)
        for i, f in enumerate(fields)])


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",",
                      timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
                      null_value: str | None = None, multiline: bool = False) -> DataFrame:
    """Headered delimited text with column types inferred from the values.

    Whole numbers within 32 bits become int, text in ``timestamp_format`` a timestamp,
    anything else stays string; empty fields read as null.  Inference reads the data
    an extra time, so use it for extracts, not for facts.  ``null_value`` names a text
    marker that also reads as null (for example the word NULL in exported extracts).
    With ``multiline`` quoted text may hold line breaks, but one task reads each file whole.
    """
    r = (spark.read.option("header", True).option("inferSchema", True).option("sep", sep)
         .option("timestampFormat", timestamp_format).option("preferDate", False)
         .option("multiLine", multiline).option("escape", '"'))
    if null_value is not None:
        r = r.option("nullValue", null_value)
    return r.csv(path)


def scan_delimited_arrays(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]],
                          list_column: tuple[str, str], sep: str = "|",
                          item_sep: str = ",") -> DataFrame:
    """Delimited text whose last field is a list of values.

    ``columns`` are the leading ``(name, type)`` fields; ``list_column`` is
    ``(name, element type)``.  An empty list field gives an empty array, an element
    that does not parse gives a null element, a bad scalar field gives null.
    """
    parts = F.split(F.col("value"), _regex_quote(sep), -1)
    n = len(columns)
    scalars = [F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in enumerate(columns)]
    raw = F.get(parts, n)
    name, elem = list_column
    items = F.when(raw.isNull(), F.lit(None)).when(raw == "", F.array()).otherwise(
        F.split(raw, _regex_quote(item_sep), -1))
    typed = F.transform(items, lambda x: x.try_cast(elem)).cast(f"array<{elem}>")
    return spark.read.text(path).select(*scalars, typed.alias(name))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multiline: bool = False) -> DataFrame:
    """JSON records (one per line, or one document per file with ``multiline``)."""
    r = spark.read.option("multiLine", multiline)
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One string column ``value`` per line."""
    return spark.read.text(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files (a folder, a file or a glob)."""
    return spark.read.parquet(path)


def scan_orc(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """ORC files; ``names`` renames the columns by position (files written by other tools)."""
    df = spark.read.orc(path)
    return df.toDF(*names) if names else df


def scan_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name the columns of landed data by position, as the target table names them."""
    return df.toDF(*names)


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A catalog table, qualified or in the current database."""
    return spark.table(f"{database}.{name}" if database else name)
