"""Reading the raw season-level tables: Parquet folders, header CSV files and the raw namespace loader."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from dugout.sources.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema

# The default manifest: raw table name -> file name inside the load folder.
DEFAULT_MANIFEST = {table: f"{table}.csv" for table in RAW_TABLES}

LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("status", StringType(), False),
        StructField("row_count", LongType(), True),
    ]
)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a raw table's declared columns by name and cast them to their declared types.

    Binding is by name, never by position. A value that does not parse as its
    declared type becomes NULL instead of failing the load; text columns are
    never parsed, so a code such as ``NA`` stays text. Undeclared columns are dropped.
    """
    present = {field.name: field.dataType for field in df.schema.fields}
    cols = []
    for name, dtype in RAW_COLUMNS[table]:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif present[name] == dtype:
            cols.append(F.col(f"`{name}`"))
        else:
            cols.append(F.col(f"`{name}`").try_cast(dtype).alias(name))
    return df.select(cols)


def read_raw_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A raw table stored as ``<folder>/<table>.parquet``, read with its declared schema.

    Parquet binds columns by name, so the declared schema selects and types the
    columns without inferring anything from the files first; a declared column
    missing from a file reads as NULL, and narrower stored integer and float types
    are widened to the declared ones.
    """
    return spark.read.schema(raw_schema(table)).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def scan_source(spark: SparkSession, table: str, folder: str | None = None, namespace: str = "raw") -> DataFrame:
    """One declared raw table: ``<folder>/<table>.parquet`` when a folder is given, else the catalog table."""
    if folder is not None:
        return read_raw_parquet(spark, folder, table)
    return conform(spark.table(f"`{namespace}`.`{table}`"), table)


class RawTables(Mapping):
    """Raw tables keyed by name, each opened on first use only.

    Opening a table lists its files and reads a footer on the driver, so a job
    that needs two tables should not pay for seven.
    """

    def __init__(self, opener, tables: Iterable[str] = RAW_TABLES):
        self._opener = opener
        self._tables = list(tables)
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            raise KeyError(table)
        if table not in self._open:
            self._open[table] = self._opener(table)
        return self._open[table]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def read_raw_folder(spark: SparkSession, folder: str, tables: Iterable[str] = RAW_TABLES) -> RawTables:
    """The raw tables of a Parquet folder, keyed by table name; each is opened when first used."""
    return RawTables(lambda table: scan_source(spark, table, folder=folder), tables)


def read_raw_catalog(spark: SparkSession, namespace: str = "raw", tables: Iterable[str] = RAW_TABLES) -> RawTables:
    """The raw tables held in a catalog namespace, as written by :func:`load_sources`."""
    return RawTables(lambda table: scan_source(spark, table, namespace=namespace), tables)


class LoadError(ValueError):
    """A source file that lacks a declared column or holds a value that its column's type cannot store."""


def header_name(column: str, header: list[str]) -> str | None:
    """The header that holds a declared column. The source writes some names, such as ``2B``, without the leading X."""
    return next((name for name in (column, column.removeprefix("X")) if name in header), None)


def _parsed(text: Column, dtype: DataType) -> Column:
    """A field as its declared type; whole numbers may be written as ``12.0``. NULL when it does not parse."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, LongType):
        number = text.try_cast("decimal(38,10)")
        return F.coalesce(text.try_cast(dtype), F.when(number == F.floor(number), number).try_cast(dtype))
    return text.try_cast(dtype)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A header CSV file of a raw table, bound by header name and cast to the declared types.

    Fields may be quoted, with quotes doubled inside, and hold commas and line breaks. Every field is read as
    text first, and only the empty field counts as NULL. An absent column, or a value that does not parse, ends
    the read with a :class:`LoadError` that names it; the values are checked before any is returned.
    """
    text = (
        spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
        .option("quote", '"').option("escape", '"').csv(path)
    )
    names = {column: header_name(column, text.columns) for column, _ in RAW_COLUMNS[table]}
    absent = [column for column, name in names.items() if name is None]
    if absent:
        raise LoadError(f"{table}: {path} has no column {', '.join(absent)}")
    fields = text.select(*[F.col(f"`{names[column]}`").alias(column) for column, _ in RAW_COLUMNS[table]])
    return parse_fields(fields, table, path)


def parse_fields(fields: DataFrame, table: str, place: str) -> DataFrame:
    """A raw table's text fields as their declared types; a :class:`LoadError` names values that do not parse."""
    typed = {c: dtype for c, dtype in RAW_COLUMNS[table] if not isinstance(dtype, StringType)}
    unplain = fields.agg(*[F.count_if((F.col(c) != "") & F.col(c).try_cast(dtype).isNull()).alias(c) for c, dtype in typed.items()]).first()
    # Only columns with values in another form need the longer parsing. For all columns of a wide table it is more code than the JVM compiles.
    other = [c for c in typed if unplain[c]]
    if other:
        unread = [F.min(F.when((F.col(c) != "") & _parsed(F.col(c), typed[c]).isNull(), F.col(c))).alias(c) for c in other]
        found = [f"{column} holds {value!r}" for column, value in fields.agg(*unread).first().asDict().items() if value is not None]
        if found:
            raise LoadError(f"{table}: in {place}, {'; '.join(found)}")
    return fields.select(*[(_parsed(F.col(c), dtype) if c in other else F.col(c).try_cast(dtype)).alias(c) for c, dtype in RAW_COLUMNS[table]])


def replace_raw_table(df: DataFrame, table: str, namespace: str = "raw", location: str | None = None) -> str:
    """Create the namespace if absent and replace the table whole, so a reload never duplicates rows."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    writer = df.write.mode("overwrite").format("parquet")
    if location is not None:
        writer = writer.option("path", f"{location.rstrip('/')}/{namespace}/{table}")
    ident = f"`{namespace}`.`{table}`"
    writer.saveAsTable(ident)
    return ident


def load_sources(
    spark: SparkSession,
    folder: str,
    manifest: Mapping[str, str] | None = None,
    namespace: str = "raw",
    location: str | None = None,
) -> DataFrame:
    """Load each manifest file into its raw table and report ``(table_name, status, row_count)``.

    A missing file is reported as ``missing`` with a NULL count; it leaves any
    earlier table of that name untouched and does not stop the other loads. A file
    that would lose values leaves its earlier table untouched too: the other files
    are loaded, then a :class:`LoadError` names every such file. Row counts are
    read back from the written tables.
    """
    manifest = dict(DEFAULT_MANIFEST if manifest is None else manifest)
    rows, damaged = [], []
    for table, file_name in manifest.items():
        path = file_name if os.path.isabs(file_name) or "://" in file_name else f"{folder.rstrip('/')}/{file_name}"
        try:
            df = read_csv(spark, path, table)
        except LoadError as exc:
            damaged.append(str(exc))
            continue
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                rows.append((table, "missing", None))
                continue
            raise
        ident = replace_raw_table(df, table, namespace, location)
        rows.append((table, "loaded", spark.table(ident).count()))
    if damaged:
        raise LoadError("; ".join(damaged))
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)
