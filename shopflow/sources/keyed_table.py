"""Keyed tables on plain Parquet folders: upsert by key, compact, rebuild, read one date.

Plain Parquet has no MERGE, so a keyed write is expressed as data.  Each write
adds a ``batch=<label>`` folder below its date, and readers keep one row per
key, chosen by the table's order columns.  So a repeated batch changes nothing,
and the order in which batches arrive doesn't matter.

Rebuilds and compactions write a folder of their own, a *part*, and readers
follow the newest row of the small ``versions`` table, which names the parts and
the dates replaced in each.  That row is written last, so readers see a rebuild
whole or not at all.  Before reading anything, a rebuild names a new part for
the batches to come; a writer that finds its part outdated after writing writes its
batch again, so no batch gets lost meanwhile.  One rebuild or compaction of a
table runs at a time; streams need not stop for it.  Old parts stay on disk.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch"
PART_COLUMN = "part"
FILE_COLUMN = "file"
# Batch label of rows that a rebuild or compaction wrote: one for each key.
SETTLED = "settled"
VERSIONS = "number long, parts array<struct<name: string, replaced: array<string>>>"


def batch_label(batch_id: int) -> str:
    """Folder label of micro-batch ``batch_id``; sorts in batch order."""
    return f"{int(batch_id):012d}"


@dataclass(frozen=True)
class Version:
    """The parts that make up a table, each with the dates that others replaced; the last takes new batches."""

    number: int = 0
    parts: tuple[tuple[str, tuple[str, ...]], ...] = (("0", ()),)

    @property
    def open_part(self) -> str:
        return self.parts[-1][0]


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one live row per key.

    path:       table folder
    schema:     stored columns, including the partition and order columns
    key:        key columns; a key without the partition column may change date
    partition:  the date column folders are split on
    order:      columns ranking the rows of one key
    keep_last:  True keeps the largest ``order`` (latest wins), False the
                smallest (earliest wins)
    visible:    columns returned to readers; hidden ones only rank rows
    deleted:    optional boolean column; a key whose winning row has it set
                is gone (a tombstone), so deletes are upserts too
    """

    path: str
    schema: T.StructType
    key: tuple[str, ...]
    partition: str
    order: tuple[str, ...]
    keep_last: bool
    visible: tuple[str, ...]
    deleted: str | None = None

    # -- versions ------------------------------------------------------------
    def _version(self, spark: SparkSession) -> Version:
        try:
            row = spark.read.schema(VERSIONS).parquet(f"{self.path}/versions").orderBy(F.desc("number")).first()
        except AnalysisException:  # never rebuilt
            return Version()
        return Version(row.number, tuple((part.name, tuple(part.replaced)) for part in row.parts))

    def _publish(self, spark: SparkSession, number: int, parts: list[tuple]) -> Version:
        """Make ``parts`` what readers see from now on: one small file, written whole."""
        (spark.createDataFrame([(number, [(name, list(gone)) for name, gone in parts])], VERSIONS)
         .coalesce(1).write.mode("append").parquet(f"{self.path}/versions"))
        return Version(number, tuple(parts))

    def _reopen(self, spark: SparkSession) -> Version:
        """Send new batches to a new part, so that those written so far are complete."""
        version, name = self._version(spark), uuid.uuid4().hex[:12]
        self._write(spark.createDataFrame([], self.schema), name, SETTLED)
        return self._publish(spark, version.number + 1, [*version.parts, (name, ())])

    def _replace(self, spark: SparkSession, version: Version, rows: DataFrame, dates: list[str] | None) -> None:
        """Put ``rows`` in place of all that the closed parts hold, or hold of ``dates``."""
        name, (*closed, open_part) = uuid.uuid4().hex[:12], version.parts
        self._write(rows, name, SETTLED)
        kept = [] if dates is None else [(part, tuple(sorted({*gone, *dates}))) for part, gone in closed]
        self._publish(spark, version.number + 1, [*kept, (name, ()), open_part])

    # -- writing -----------------------------------------------------------
    def _write(self, rows: DataFrame, part: str, label: str) -> None:
        """Write ``rows`` to few files a date, however many tasks they come from."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        (rows.select(*cols).hint("rebalance", self.partition).withColumn(BATCH_COLUMN, F.lit(label)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.partition, BATCH_COLUMN)
         .parquet(f"{self.path}/{PART_COLUMN}={part}"))

    def write_batch(self, rows: DataFrame, batch_id: int) -> bool:
        """Upsert one micro-batch; returns False when the batch was empty."""
        rows = rows.persist()
        try:
            if rows.isEmpty():
                return False
            written = None
            while written != (part := self._version(rows.sparkSession).open_part):
                self._write(rows, part, batch_label(batch_id))
                written = part
            return True
        finally:
            rows.unpersist()

    def write_backfill(self, rows: DataFrame, dates: list[str] | None = None) -> None:
        """Replace the table, or ``dates`` of it, by the rows of a rebuild.

        ``rows`` hold one row for each key, and those of ``dates`` alone where
        given.  Batches written meanwhile count on top of them.
        """
        spark = rows.sparkSession
        self._replace(spark, self._reopen(spark), rows, dates)

    def compact(self, spark: SparkSession) -> list[str]:
        """Leave one row for each key and few files in the dates that batches touched; returns these dates.

        Dates without new batches keep their files.
        """
        if self._batches(self._all(spark, self._version(spark))).isEmpty():
            return []
        version = self._reopen(spark)
        stored = self._all(spark, Version(version.number, version.parts[:-1]))
        touched = self._batches(stored).select(self.partition)
        if self.partition not in self.key:  # a key may have left another date
            keys = self._batches(stored).select(*self.key).distinct()
            touched = touched.union(stored.join(keys, list(self.key), "left_semi").select(self.partition))
        dates = sorted(str(row[0]) for row in touched.distinct().collect())
        self._replace(spark, version, self._winners(stored.where(F.col(self.partition).isin(dates))), dates)
        return dates

    # -- reading -----------------------------------------------------------
    def _all(self, spark: SparkSession, version: Version) -> DataFrame:
        """Every stored row that counts, with the part, batch and file that it came with."""
        labels = [T.StructField(name, T.StringType()) for name in (PART_COLUMN, BATCH_COLUMN)]
        full = T.StructType([*self.schema.fields, *labels])
        try:
            rows = (spark.read.schema(full).option("basePath", self.path)
                    .parquet(*(f"{self.path}/{PART_COLUMN}={name}" for name, _ in version.parts)))
            rows = rows.select("*", F.col("_metadata.file_path").alias(FILE_COLUMN))
        except AnalysisException:
            if version.number:
                if len(version.parts) > 1 and version.parts[0][0] == "0":  # rebuilt before any batch came
                    return self._all(spark, Version(version.number, version.parts[1:]))
                raise
            return spark.createDataFrame([], full.add(FILE_COLUMN, T.StringType()))
        for name, replaced in version.parts:
            if replaced:
                rows = rows.where((F.col(PART_COLUMN) != name) | ~F.col(self.partition).isin(list(replaced)))
        return rows

    def _batches(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col(BATCH_COLUMN) != SETTLED)

    def _winners(self, rows: DataFrame) -> DataFrame:
        rank = [F.col(c).desc() if self.keep_last else F.col(c).asc() for c in self.order]
        first = F.row_number().over(Window.partitionBy(*self.key).orderBy(*rank))
        return rows.withColumn("_rank", first).where(F.col("_rank") == 1).drop("_rank")

    def _live(self, winners: DataFrame, *more: str) -> DataFrame:
        if self.deleted:
            winners = winners.where(~F.coalesce(F.col(self.deleted), F.lit(False)))
        return winners.select(*self.visible, *more)

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        """Every stored row, winners or not, with its batch label; none before the first write."""
        return self._all(spark, self._version(spark))

    def files(self, spark: SparkSession) -> DataFrame:
        """``(date, file, rows)``: the data files that hold each date."""
        return (self.stored_rows(spark).groupBy(F.col(self.partition).alias("date"), FILE_COLUMN)
                .agg(F.count("*").alias("rows")))

    def read(self, spark: SparkSession) -> DataFrame:
        """All live rows, one per key."""
        return self._live(self._winners(self.stored_rows(spark)))

    def read_dated(self, spark: SparkSession) -> DataFrame:
        """All live rows with the date they are stored under, also where readers don't see it otherwise."""
        more = () if self.partition in self.visible else (self.partition,)
        return self._live(self._winners(self.stored_rows(spark)), *more)

    def read_partition(self, spark: SparkSession, value: str) -> DataFrame:
        """Live rows of one date; only its files are opened (see ``read_partitions``)."""
        return self.read_partitions(spark, [value])

    def read_partitions(self, spark: SparkSession, values: list[str]) -> DataFrame:
        """Live rows of some dates; only their files are opened.

        Where a key may change date, batches written since the last compaction
        may hold newer rows of it elsewhere.  Only then are the key and order
        columns of other dates read too.
        """
        stored = self.stored_rows(spark)
        here = stored.where(F.col(self.partition).isin(list(values)))
        if self.partition in self.key or self._batches(stored).isEmpty():
            return self._live(self._winners(here))
        rank = F.struct(*self.order)
        best = (F.max if self.keep_last else F.min)(rank).alias("_best")
        winner = stored.join(here.select(*self.key).distinct(), list(self.key), "left_semi").groupBy(*self.key).agg(best)
        return self._live(self._winners(here.join(winner, list(self.key)).where(rank == F.col("_best"))))
