"""Judge URLs by rules for hosts and paths, of which the most specific one wins.

A rule names a host and a path. It fits that host and all its subdomains if the
URL's path starts with the rule's. Written with the host's labels reversed
(``org.example/es/``), the rules of a domain are prefixes, and so intervals of
the sorted keys that either nest or don't meet. URLs and rules are therefore
sorted together and swept once for each number of labels that rules' hosts have:
every rule carries the stack of rules it is nested in, and a URL takes the
innermost one that still holds it from the last stack before it.

A domain with many URLs is swept in pieces, each with all rules of that domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meetflow.llm.shared import lower_ascii

# A domain with over 1/SHARES of all rows is swept in pieces of that size, so
# fewer than SHARES domains are split, and their list is small enough to broadcast.
SHARES = 1_000


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")


def _domain(name: Column, labels: int) -> Column:
    """The last ``labels`` labels of a host, in reverse order."""
    return F.array_join(F.reverse(F.split(F.substring_index(name, ".", -labels), r"\.")), ".")


def _stacks(rules: DataFrame, lengths: list[int]) -> DataFrame:
    """``(domain, path, stack)``: each rule with the rules around it, outermost first."""
    prefixes = F.explode(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.char_length("path")))
    inner = rules.select("domain", "path", prefixes.alias("n")).select("domain", "path", F.expr("left(path, n)").alias("prefix"))
    outer = rules.select("domain", F.col("path").alias("prefix"), F.struct(F.char_length("path").alias("n"), "path", "rule", "verdict").alias("around"))
    return inner.join(outer, ["domain", "prefix"]).groupBy("domain", "path").agg(F.array_sort(F.collect_list("around")).alias("stack"))


def _sweep(urls: DataFrame, rules: DataFrame, labels: int, lengths: list[int], total: int) -> DataFrame:
    """``urls`` with ``found`` replaced where a rule for a host of ``labels`` labels fits."""
    own = rules.where(F.col("labels") == labels).withColumn("domain", _domain(F.col("host"), labels))
    placed = urls.withColumn("domain", _domain(F.col("host"), labels))
    pieces = F.ceil(F.col("count") * SHARES / total).cast("int")
    hot = F.broadcast(placed.groupBy("domain").count().select("domain", pieces.alias("pieces")).where("pieces > 1"))
    piece = F.pmod(F.xxhash64("row"), F.coalesce("pieces", F.lit(1))).cast("int")
    swept = placed.join(hot, "domain", "left").select("*", piece.alias("piece"), F.lit(True).alias("is_url")).drop("pieces")
    split = F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1))
    pushed = _stacks(own, lengths).join(hot, "domain", "left").select("domain", "path", "stack", split.alias("piece"), F.lit(False).alias("is_url"))
    before = Window.partitionBy("domain", "piece").orderBy("path", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    return (
        swept.unionByName(pushed, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(before))
        .where("is_url")
        .select("row", "host", "path", F.coalesce(F.try_element_at(active, F.lit(-1)).dropFields("n", "path"), "found").alias("found"))
    )


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Each row of ``urls`` as a struct ``row``, with its ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule for a longer host goes
    before one for a shorter host, then the longer path wins; of rules for the
    same host and path, the greatest verdict counts (``block`` beats ``allow``).
    ``rule`` is the winning rule's host and path in one string. A URL that no rule
    fits has a null ``rule`` and the verdict ``default``. A null URL, or one
    without ``://``, has an empty host and path. Rules with a null host or path
    fit nothing.
    """
    rows = urls.select(F.struct("*").alias("row"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    named = rules.where("host is not null and path is not null").select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
    own = (
        named.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select("*", F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"))
    )
    sizes = own.select("labels", F.char_length("path").alias("n")).distinct().collect()  # small numbers, not rules
    found = rows.withColumn("found", F.lit(None).cast("struct<rule:string,verdict:string>"))
    total = urls.count() if sizes else 0
    for labels in sorted({r["labels"] for r in sizes}):
        found = _sweep(found, own, labels, sorted({r["n"] for r in sizes if r["labels"] == labels}), max(total, 1))
    return found.select(
        "row", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )
