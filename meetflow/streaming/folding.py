"""Fold the old epochs of a table that a stream writes epoch by epoch.

Every micro-batch leaves an epoch folder, so a table gets slower to list and to read
the longer its stream runs. Folding copies a range of epochs into one run: few
files, sorted by the table's keys, in ``<table>.folded/<first>-<last>``. A new run
takes in the runs before it that hold no more epochs than it does. The number of
runs, and how often a row is copied, therefore grows with the logarithm of the
number of epochs.

Readers take the newest runs that join up, and the epochs after them; they don't
list folded epochs. A run counts once it is complete, and folding removes nothing,
so readers see the same rows before, during and after it. ``retired`` names the
folders that may be deleted once no reader is left that started earlier.

Streams follow such a table by epoch and not by file name: each epoch is announced
by one row in ``<table>.epochs``, and its rows are read from wherever they are by then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

EPOCH = "epoch"

Run = tuple[int, ...]  # first and last epoch, then the edition if the run was rewritten


def epoch_path(table: str, epoch_id: int) -> str:
    return f"{table}/{EPOCH}={int(epoch_id)}"


def run_path(table: str, run: Run) -> str:
    return f"{table}.folded/{'-'.join(map(str, run))}"


def _edition(run: Run) -> int:
    return run[2] if len(run) > 2 else 0


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists).

    Sessions without JVM access (e.g. Spark Connect) report False, so the
    caller falls back to rewriting the output.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return bool(marker.getFileSystem(conf).exists(marker))
    except Exception:
        return False


def _all_runs(spark: SparkSession, table: str) -> list[Run]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}.folded")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return [tuple(map(int, name.split("-"))) for name in names]


def runs(spark: SparkSession, table: str) -> list[Run]:
    """The runs that readers take, oldest first: together they hold every folded epoch once."""
    chosen: list[Run] = []
    for run in sorted(_all_runs(spark, table), key=lambda r: (-r[1], r[0], -_edition(r))):
        if (not chosen or run[1] == chosen[-1][0] - 1) and committed(spark, run_path(table, run)):
            chosen.append(run)
    return chosen[::-1]


def open_epochs(spark: SparkSession, table: str, folded: Sequence[Run]) -> list[int]:
    """Complete epochs that no run of ``folded`` holds. Epochs are numbered from 0 without gaps."""
    epochs = [folded[-1][1] + 1 if folded else 0]
    while committed(spark, epoch_path(table, epochs[-1])):
        epochs.append(epochs[-1] + 1)
    return epochs[:-1]


def read(spark: SparkSession, table: str, schema: str | None = None, epochs: Sequence[int] | None = None) -> DataFrame | None:
    """The rows of ``table`` with their ``epoch``, or None if it has no complete epoch.

    ``epochs`` asks for some epochs only: runs and folders without them are left alone.
    """
    folded = runs(spark, table)
    later = open_epochs(spark, table, folded)
    if epochs is not None:
        folded = [r for r in folded if any(r[0] <= e <= r[1] for e in epochs)]
        later = [e for e in later if e in set(epochs)]
    found = []
    if folded:
        reader = spark.read.schema(f"{schema}, {EPOCH} int") if schema else spark.read
        found.append(reader.parquet(*(run_path(table, r) for r in folded)))
    if later:
        reader = spark.read.schema(schema) if schema else spark.read
        found.append(reader.option("basePath", table).parquet(*(epoch_path(table, e) for e in later)))
    if not found:
        return None
    rows = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    return rows if epochs is None else rows.where(F.col(EPOCH).isin(list(epochs)))


def fold(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame] | None = None,
    keep: int = 1,
    change: Callable[[DataFrame], DataFrame] | None = None,
) -> Run | None:
    """Fold all complete epochs but the last ``keep`` into a run sorted by ``keys``.

    ``reduce`` may merge rows, such as those of one key; its result needs no
    ``epoch``. ``change`` may change rows but not their epoch. Files carry Bloom filters
    of the keys, so that a lookup reads only the parts that can hold its key.
    """
    folded = runs(spark, table)
    epochs = open_epochs(spark, table, folded)
    epochs = epochs[: len(epochs) - keep]
    if not epochs:
        return None
    first, last = epochs[0], epochs[-1]
    while folded and folded[-1][1] - folded[-1][0] <= last - first:
        first = folded.pop()[0]
    rows = read(spark, table, epochs=range(first, last + 1))
    if change:
        rows = change(rows)
    if reduce:
        rows = reduce(rows).withColumn(EPOCH, F.lit(last))
    _write_run(table, (first, last), rows, keys)
    return first, last


def rewrite(spark: SparkSession, table: str, run: Run, keys: Sequence[str], change: Callable[[DataFrame], DataFrame]) -> Run:
    """Write ``run`` anew with its rows changed; readers take the new edition from then on."""
    edition = (run[0], run[1], _edition(run) + 1)
    _write_run(table, edition, change(spark.read.parquet(run_path(table, run))), keys)
    return edition


def _write_run(table: str, run: Run, rows: DataFrame, keys: Sequence[str]) -> None:
    writer = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite")
    writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")  # sized by the keys of a file
    for key in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.parquet(run_path(table, run))


def fold_if_due(spark: SparkSession, table: str, every: int | None, keys: Sequence[str], reduce=None) -> None:
    """Fold once more than ``every`` epochs are open."""
    if every and len(open_epochs(spark, table, runs(spark, table))) > every:
        fold(spark, table, keys, reduce)


def retired(spark: SparkSession, table: str) -> list[str]:
    """Folders that new readers no longer use: folded epochs and runs that a larger run took in."""
    used = runs(spark, table)
    if not used:
        return []
    old = [run_path(table, r) for r in _all_runs(spark, table) if r not in used and r[1] <= used[-1][1]]
    return old + [p for e in range(used[-1][1] + 1) if committed(spark, p := epoch_path(table, e))]


def announce(spark: SparkSession, table: str, epoch_id: int, replayed: bool = False) -> None:
    """Tell streams that follow ``table`` that an epoch is complete, once for each epoch."""
    path = f"{table}.epochs"
    if replayed:
        try:
            if not spark.read.schema(f"{EPOCH} int").parquet(path).where(F.col(EPOCH) == epoch_id).isEmpty():
                return
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    spark.range(1).select(F.lit(int(epoch_id)).alias(EPOCH)).coalesce(1).write.mode("append").parquet(path)


def follow(spark: SparkSession, table: str, write: Callable[[DataFrame, int], None], schema: str | None = None, epochs_per_batch: int | None = None):
    """A stream writer that hands ``write`` the rows of newly announced epochs, each epoch once.

    Set a trigger and a checkpoint, then start it; at least one epoch must be there.
    """
    notices = spark.readStream.schema(f"{EPOCH} int")
    if epochs_per_batch:
        notices = notices.option("maxFilesPerTrigger", str(epochs_per_batch))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        epochs = sorted({r[EPOCH] for r in batch.collect()})  # numbers, not rows of the table
        if epochs:
            write(read(batch.sparkSession, table, schema, epochs).drop(EPOCH), batch_id)

    return notices.parquet(f"{table}.epochs").writeStream.foreachBatch(deliver)
