"""Per-player season batting totals, kept current while batting lines arrive as files.

The stream is the batch roll-up applied to an unbounded input: the same staging
and ``groupBy(player_id, year_id)`` run as a stateful streaming aggregation.
There is no watermark on purpose, so no season is ever closed: a line for any
season, however old, still updates that season's totals.

Each micro-batch emits only the seasons it changed (``update`` mode) and writes
them under ``<output>/changes/batch_id=<n>``. Rewriting that folder is
idempotent, so a batch replayed after a failure or restart replaces its own
output instead of adding to it; together with the checkpointed offsets and
state, every line counts exactly once. Readers resolve the newest version of
each season with one grouped ``max_by``; compaction folds the batches so far
into a snapshot, after which readers skip the folded batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dugout.operators.players import BATTING_SUMS, SEASON_KEY, batting_seasons
from dugout.operators.staging import stg_batting
from dugout.sources.raw import conform
from dugout.sources.schemas import raw_schema

ROLLUP_COLUMNS = [*SEASON_KEY, "team_id", "league_id", *BATTING_SUMS]


def batting_lines_stream(spark: SparkSession, source: str, file_pattern: str | None = None,
                         fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Batting lines of the raw layout arriving as files in the ``source`` folder, read with a declared schema."""
    reader = spark.readStream.schema(raw_schema("batting")).format(fmt)
    if fmt == "csv":
        # A stream needs its schema up front, which CSV applies by position; checking each file's header
        # against the declared names makes a file with reordered columns fail instead of loading shifted values.
        reader = reader.option("header", True).option("enforceSchema", False)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.load(source), "batting")


def season_totals_stream(lines: DataFrame) -> DataFrame:
    """The streaming roll-up: staged lines grouped to player seasons, state kept for every season."""
    return batting_seasons(stg_batting(lines))


def _write_changes(output: str):
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.select(*ROLLUP_COLUMNS).write.mode("overwrite").parquet(f"{output}/changes/batch_id={batch_id}")

    return write


def start_stint_rollup(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the roll-up of a stream of batting lines into ``output``, restartable from ``checkpoint``."""
    writer = (
        season_totals_stream(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(output))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest_snapshot(spark: SparkSession, output: str) -> int | None:
    """The batch id reached by the newest complete snapshot, from the log of committed snapshots."""
    try:
        log = spark.read.parquet(f"{output}/snapshot_log")
    except AnalysisException:
        return None
    return log.agg(F.max("through")).first()[0]


def current_season_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest totals of every player season written so far by the roll-up.

    Reads the newest complete snapshot, if there is one, and only the change
    batches after it (the rest are pruned by their folder), then keeps the newest
    version of each season.
    """
    changes = spark.read.parquet(f"{output}/changes")
    through = _latest_snapshot(spark, output)
    if through is not None:
        snapshot = spark.read.parquet(f"{output}/snapshots/through={through}").withColumn(
            "batch_id", F.lit(through).cast(changes.schema["batch_id"].dataType)
        )
        changes = changes.where(F.col("batch_id") > through).unionByName(snapshot)
    latest = F.max_by(F.struct(*ROLLUP_COLUMNS[2:]), F.col("batch_id"))
    return changes.groupBy(*SEASON_KEY).agg(latest.alias("_latest")).select(*SEASON_KEY, "_latest.*")


def compact_season_totals(spark: SparkSession, output: str) -> int | None:
    """Fold every change batch written so far into a new snapshot and return the batch id it reaches.

    The snapshot is written to its own folder, and only after that write has
    committed is it entered in the snapshot log that readers consult, so an
    interrupted compaction leaves readers on the previous state. Nothing is
    deleted; older batches are simply no longer read.
    """
    reached = spark.read.parquet(f"{output}/changes").agg(F.max("batch_id")).first()[0]
    if reached is None or reached == _latest_snapshot(spark, output):
        return reached
    current_season_totals(spark, output).write.mode("overwrite").parquet(f"{output}/snapshots/through={reached}")
    entry = spark.range(1).select(F.current_timestamp().alias("committed_at"))
    entry.write.mode("overwrite").parquet(f"{output}/snapshot_log/through={reached}")
    return reached


def run_stint_rollup(spark: SparkSession, source: str, output: str, checkpoint: str,
                     file_pattern: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Process every line that has arrived so far, stop, and return the current totals."""
    query = start_stint_rollup(batting_lines_stream(spark, source, file_pattern, fmt), output, checkpoint,
                               available_now=True)
    query.awaitTermination()
    return current_season_totals(spark, output)
