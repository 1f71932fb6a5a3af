"""Idempotent micro-batch sinks for ``foreachBatch``, and their readers.

Each sink writes micro-batch ``e`` into its own folder ``<table>/epoch=<e>``
with overwrite, so replaying a batch after a failure replaces its earlier,
possibly partial, output with the same rows. Only the sink writes there. Readers see
the union of all epochs, reduced by the table's key where a key applies. Sinks with
``fold_every`` fold old epochs into few sorted files (``meetflow.streaming.folding``).

* ``PositionLogSink``: an append-only log keyed by ``(partition, offset)``;
  a position already landed by an earlier batch is skipped.
* ``UpsertSink``: a keyed table where the row with the greatest ordering wins.
* ``DistinctSink``: a keyed set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from meetflow.operators.latest import latest_per_key
from meetflow.streaming import folding
from meetflow.streaming.folding import EPOCH, committed, epoch_path

POSITION = ["partition", "offset"]


def read_epochs(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """All epoch folders of ``table`` with an ``epoch`` column, or None if none exist yet.

    A ``schema`` (without ``epoch``) spares reading file footers to infer one.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(table)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows of an epoch table, folded or not, without the ``epoch`` column."""
    df = folding.read(spark, table) if folding.runs(spark, table) else read_epochs(spark, table)
    if df is None:
        raise FileNotFoundError(f"no output written yet at {table}")
    return df.drop(EPOCH)


def _position_ranges(rows: DataFrame) -> Sequence:
    """Per log partition, the smallest and greatest offset of a batch (a few rows).

    From a table this reads the positions alone, and neither payloads nor what is made of them.
    """
    return rows.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()


def _unseen(rows: DataFrame, landed: DataFrame, ranges: Sequence) -> DataFrame:
    """``rows`` whose position isn't in ``landed``, of which only the ``ranges`` are read."""
    if not ranges:
        return rows
    in_range = reduce(
        lambda a, b: a | b,
        [(F.col("partition") == r["partition"]) & F.col("offset").between(r["lo"], r["hi"]) for r in ranges],
    )
    return rows.join(landed.where(in_range).select(*POSITION), POSITION, "left_anti")


class PositionLogSink:
    """Append rows keyed by log position, each position exactly once.

    Copies of a position within a batch collapse to one row (copies are
    identical). Positions written by other epochs are skipped: only the offset
    ranges the batch touches are read back, and files are sorted by position,
    so Parquet statistics prune the rest of the log. ``transform`` leaves positions as
    they are; ``derive`` adds columns that only new rows need. ``quarantine`` receives
    the rows for which ``quarantine_when`` holds, with the same columns.

    A replayed micro-batch whose output was already committed is left as it
    is, so streams reading the log table never see its files twice; an output
    cut short by a failure is rewritten. With ``fold_every``, old epochs are folded
    once more than that many are open, which bounds what a micro-batch lists.
    ``announced`` logs can be followed across that (``folding.follow``).
    """

    def __init__(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        derive: Callable[[DataFrame], DataFrame] | None = None,
        quarantine: str | None = None,
        quarantine_when: Callable[[], object] | None = None,
        fold_every: int | None = None,
        announced: bool = False,
    ):
        self.table = table
        self.transform = transform
        self.derive = derive
        self.quarantine = quarantine
        self.quarantine_when = quarantine_when
        self.fold_every, self.announced = fold_every, announced

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        target = epoch_path(self.table, epoch_id)
        folded = folding.runs(spark, self.table) if self.fold_every else []
        if folded and epoch_id <= folded[-1][1]:
            return
        if committed(spark, target):
            self._finish(spark, target, epoch_id, replayed=True)
            return
        rows = self.transform(batch) if self.transform else batch
        position = "partition int, offset bigint"
        landed = folding.read(spark, self.table, position) if self.fold_every else read_epochs(spark, self.table, position)
        if landed is not None:
            rows = _unseen(rows, landed.where(F.col(EPOCH) != F.lit(int(epoch_id))), _position_ranges(batch))
        rows = rows.dropDuplicates(POSITION)
        rows = self.derive(rows) if self.derive else rows
        rows.sortWithinPartitions(*POSITION).write.mode("overwrite").parquet(target)
        self._finish(spark, target, epoch_id)

    def _finish(self, spark: SparkSession, target: str, epoch_id: int, replayed: bool = False) -> None:
        self._quarantine(spark, target, epoch_id)
        if self.announced:
            folding.announce(spark, self.table, epoch_id, replayed)
        folding.fold_if_due(spark, self.table, self.fold_every, POSITION)

    def _quarantine(self, spark: SparkSession, target: str, epoch_id: int) -> None:
        if self.quarantine is None:
            return
        out = epoch_path(self.quarantine, epoch_id)
        if not committed(spark, out):
            spark.read.parquet(target).where(self.quarantine_when()).write.mode("overwrite").parquet(out)


class UpsertSink:
    """Keyed table: per key, the row with the greatest ``order`` wins.

    Each epoch stores its own latest row per key; ``read`` reduces
    across epochs, so the order in which batches arrive, or a replay, cannot
    change what readers see. Folding keeps one row per key, so the table stays
    as small as its keys, however many batches it took. Where keys seldom repeat within
    a batch, ``reduce_batches=False`` stores all its rows and saves their shuffle.
    """

    def __init__(self, table: str, keys: Sequence[str], order: Sequence[str], values: Sequence[str], fold_every: int | None = None,
                 reduce_batches: bool = True):
        self.table, self.keys, self.order, self.values = table, list(keys), list(order), list(values)
        self.fold_every, self.reduce_batches = fold_every, reduce_batches

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.order, self.values)

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        rows = self._reduce(batch) if self.reduce_batches else batch.select(*self.keys, *self.values, *self.order).dropna(subset=self.keys)
        rows.write.mode("overwrite").parquet(epoch_path(self.table, epoch_id))
        folding.fold_if_due(batch.sparkSession, self.table, self.fold_every, self.keys, self._reduce)

    __call__ = write

    def read(self, spark: SparkSession, keep_order: bool = False) -> DataFrame:
        rows = self._reduce(read_table(spark, self.table))
        return rows if keep_order else rows.drop(*self.order)


def compact_upserts(
    spark: SparkSession,
    table: str,
    out: str,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Fold per-epoch upsert outputs into one new table ``out`` with one row per key.

    ``out`` must not exist yet; once it is written, readers switch to it and
    the epoch folders can be retired. The ordering columns are kept, so the
    compacted table can itself be read or compacted again with the same result.
    Files are range-partitioned and sorted by key, so a lookup by key reads
    only the files (and row groups) whose key range can hold it.
    """
    latest = latest_per_key(read_table(spark, table), keys, order, values)
    latest.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


class DistinctSink:
    """Keyed set: each epoch stores its distinct keys; readers take the union."""

    def __init__(self, table: str, keys: Sequence[str], fold_every: int | None = None):
        self.table, self.keys, self.fold_every = table, list(keys), fold_every

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*self.keys)
        for k in self.keys:
            rows = rows.where(F.col(k).isNotNull())
        rows.distinct().write.mode("overwrite").parquet(epoch_path(self.table, epoch_id))
        folding.fold_if_due(batch.sparkSession, self.table, self.fold_every, self.keys, lambda r: r.select(*self.keys).distinct())

    __call__ = write

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.table).select(*self.keys).distinct()
