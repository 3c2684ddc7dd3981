"""Deliveries that arrive as rows holding the text of whole CSV files, each with its own column order."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from dugout.operators.joins import union_all
from dugout.sources.raw import LoadError, header_name, parse_fields, replace_raw_table
from dugout.sources.schemas import RAW_COLUMNS, RAW_TABLES
from dugout.sources.sinks import cut_lineage

PROBLEM = "_problem"
BATCH_RECORDS = 10_000


def file_records(files: DataFrame, table: str, content: str = "content") -> DataFrame:
    """The records of all files of a raw table, as text columns in declared order.

    Quoted fields may hold commas, line breaks and doubled quotes, and an empty field is NULL. A file without a
    declared column, or with a record of another length than its header, gives a row that says so in ``_problem``.
    """
    columns = [column for column, _ in RAW_COLUMNS[table]]
    schema = pa.schema([(name, pa.string()) for name in [*columns, PROBLEM]])

    def parse(text: str) -> Iterator[list[str | None]]:
        csv.field_size_limit(2**31 - 1)
        records = csv.reader(io.StringIO(text, newline=""))
        header = next(records, [])
        names = [header_name(column, header) for column in columns]
        absent = [column for column, name in zip(columns, names) if name is None]
        if absent:
            yield [None] * len(columns) + [f"no column {', '.join(absent)}"]
            return
        places = [header.index(name) for name in names]
        for record in records:
            if len(record) == len(header):
                yield [record[place] or None for place in places] + [None]
            elif record:
                yield [None] * len(columns) + [f"{len(record)} fields under {len(header)} headers near line {records.line_num}"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                rows = []
                for row in parse(text.as_py() or ""):
                    rows.append(row)
                    if len(rows) == BATCH_RECORDS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], schema=schema)

    texts = files.where(F.col("table_name") == table).select(content)
    return texts.mapInArrow(read, ", ".join(f"`{name}` string" for name in schema.names))


def column_profile(rows: DataFrame, table: str) -> DataFrame:
    """Per column of a raw table: rows, filled values, distinct values, sum of whole numbers and length of texts.

    Values are counted as (column, value) pairs in one shuffle, so no column needs a pass of its own.
    """
    kinds = {c: "number" if isinstance(d, LongType) else "text" if isinstance(d, StringType) else "other" for c, d in RAW_COLUMNS[table]}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value")) for c, kind in kinds.items()
    ])
    counts = rows.select(F.inline(cells)).groupBy("column_name", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    number = F.when(F.col("kind") == "number", F.col("value")).cast("decimal(38,0)")
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.sum(number * F.col("n")).cast("bigint").alias("value_sum"),
        F.sum(F.when(F.col("kind") == "text", F.length("value") * F.col("n"))).alias("text_length"),
    ).select(F.lit(table).alias("table_name"), "*")


def load_file_texts(files: DataFrame, namespace: str, location: str | None = None) -> DataFrame:
    """Load delivered files (``table_name``, ``content``) into raw tables and profile every column as read back.

    Each raw table is replaced whole. A table whose files lack a column or hold an unreadable value keeps its earlier
    content; the others are loaded, then a :class:`LoadError` names what was wrong.
    """
    delivered = [row[0] for row in files.where(F.col("table_name").isin(list(RAW_TABLES))).select("table_name").distinct().collect()]
    profiles, damaged = [], []
    for table in sorted(delivered):
        records = cut_lineage(file_records(files, table), f"delivered-{table}")
        problem = records.agg(F.min(PROBLEM)).first()[0]
        try:
            if problem is not None:
                raise LoadError(f"{table}: a delivered file has {problem}")
            ident = replace_raw_table(parse_fields(records.drop(PROBLEM), table, "the delivered files"), table, namespace, location)
        except LoadError as exc:
            damaged.append(str(exc))
            continue
        profiles.append(column_profile(files.sparkSession.table(ident), table))
    if damaged:
        raise LoadError("; ".join(damaged))
    if not profiles:
        raise LoadError("the delivery holds no file of a raw table")
    return union_all(profiles)
