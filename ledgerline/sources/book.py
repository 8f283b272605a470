"""Typed reads of the book's tables.

Each table is read with its declared schema; nothing is inferred.  Before the
read, the file's own footer schema is compared with the declaration, so a
changed column name or type fails with an error that names the table instead
of surfacing later as a bad cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.schema import BOOK_TABLES, TABLES


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declaration."""


def table_path(book_dir: str, name: str) -> str:
    return f"{book_dir.rstrip('/')}/{name}.parquet"


def _differences(declared: StructType, found: StructType) -> list[str]:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extra = sorted(set(found_types) - {f.name for f in declared.fields})
    problems.extend(f"undeclared column {c}" for c in extra)
    return problems


def read_table(spark: SparkSession, book_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table of the book with its declared schema."""
    declared = TABLES[name]
    path = table_path(book_dir, name)
    if verify:
        found = spark.read.parquet(path).schema
        problems = _differences(declared, found)
        if problems:
            raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


def load_book(spark: SparkSession, book_dir: str, names: tuple[str, ...] = BOOK_TABLES) -> dict[str, DataFrame]:
    """The named tables of the book, keyed by table name."""
    return {name: read_table(spark, book_dir, name) for name in names}


def typed_scan(spark: SparkSession, book_dir: str) -> DataFrame:
    """One row per table: what was read, with row and column counts.

    The twelve counts are independent scans; they are unioned so Spark runs
    them as one job, each count using only Parquet footers where it can.
    """
    parts = []
    for name in BOOK_TABLES:
        df = read_table(spark, book_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
