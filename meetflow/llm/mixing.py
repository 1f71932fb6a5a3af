"""Mix a corpus to target weights by raking.

Token counts are tallied per source, language and topic. Iterative proportional
fitting then finds one factor for each value of the three so that a sample of a
stated size meets all three sets of target shares. A document's probability is
the product of its factors, at most 1: what is rarer than its target is kept
whole, the rest makes up for it, and targets out of reach are logged.

Sources may be many: they stay in a Spark table with one small matrix of
language by topic each, and an iteration sends back only sums of such matrices.
Languages and topics are those that have a target, and the rest.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetflow.llm.shared import cut

REST = "(rest)"
TOLERANCE = 1e-4
MAX_ITERATIONS = 50
MISSED = 0.005  # a share this far below its target is logged


@dataclass
class Targets:
    """Target shares of tokens. A source's share is proportional to its tokens
    to the power ``source_power``: 1 keeps the sources' shares, 0 makes them
    equal. Shares of languages and topics are scaled to what the corpus holds;
    values without a share form one group that keeps its present share. ``size``
    is the part of the corpus's tokens that the sample holds."""

    source_power: float
    lang: dict[str, float]
    topic: dict[str, float]
    size: float = 0.5


def tokens(text: Column) -> Column:
    """Tokens of ``text``, by its number of white-space separated words."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _group(column: str, shares: dict[str, float]) -> Column:
    return F.when(F.col(column).isin(*shares), F.col(column)).otherwise(F.lit(REST)) if shares else F.lit(REST)


def _shares(targets: dict[str, float], held: np.ndarray, names: list[str]) -> np.ndarray:
    """Target share of each name, 0 for names the corpus doesn't hold."""
    present = held > 0
    rest = held[-1] / held.sum()
    wanted = np.array([targets.get(n, 0.0) for n in names]) * present
    scaled = wanted / wanted.sum() * (1 - rest) if wanted.sum() else wanted
    scaled[-1] = rest if wanted.sum() else 1.0
    return scaled


def _within(wanted: np.ndarray, held: np.ndarray, size: float) -> np.ndarray:
    """``size`` tokens in the proportions of ``wanted``; where that is more than
    ``held``, all of it, and the others make up for it."""
    whole = np.zeros(len(held), bool)
    while True:
        free = np.where(whole, 0, wanted)
        drawn = np.where(whole, held, free * max(size - held[whole].sum(), 0) / (free.sum() or 1))
        more = ~whole & (drawn > held)
        if not more.any():
            return drawn
        whole |= more


def _drawn(cells: np.ndarray, wanted: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each cell, in proportion to ``inner`` but at most 1, that
    draws ``wanted`` tokens of each row of ``cells``; and which cells are kept whole."""
    order = np.argsort(-inner)
    sorted_cells, factors = cells[:, order], inner[order]
    before = np.cumsum(sorted_cells, 1) - sorted_cells
    after = np.cumsum((sorted_cells * factors)[:, ::-1], 1)[:, ::-1]
    scale = np.divide(wanted[:, None] - before, after, out=np.full(cells.shape, np.inf), where=after > 0)
    fits = (scale * factors <= 1) & (after > 0)
    first = np.where(fits.any(1), fits.argmax(1), 0)
    chosen = np.where(fits.any(1), scale[np.arange(len(cells)), first], np.inf)
    raw = np.where(inner > 0, chosen[:, None] * np.where(inner > 0, inner, 1), 0)
    return np.clip(raw, 0, 1), raw >= 1


def _log_missed(kind: str, names: list[str], shares: np.ndarray, drawn: np.ndarray) -> None:
    for name, share, got in zip(names, shares, drawn / drawn.sum()):
        if got < share - MISSED:
            logging.getLogger(__name__).warning("%s %s: %.1f%% of the sample's tokens, target %.1f%%", kind, name, 100 * got, 100 * share)


def weights(documents: DataFrame, targets: Targets) -> DataFrame:
    """``(source, lang_group, topic_group, factor, probability)``: by what factor
    the share of a cell grows or shrinks in the sample, and what part of it is drawn.

    ``documents`` has ``source``, ``lang``, ``topic`` and ``tokens``; null is a
    value of its own. Cells without tokens are left out.
    """
    langs, topics = [*targets.lang, REST], [*targets.topic, REST]
    cells = documents.select("source", _group("lang", targets.lang).alias("lang_group"), _group("topic", targets.topic).alias("topic_group"), "tokens")
    tallies = [
        F.sum(F.when((F.col("lang_group") == a) & (F.col("topic_group") == b), F.col("tokens")).otherwise(0)).cast("double")
        for a in langs
        for b in topics
    ]
    by_source = cells.groupBy("source").agg(F.array(*tallies).alias("cells"), F.sum("tokens").cast("double").alias("total")).where("total > 0")
    by_source = cut(by_source.coalesce(documents.sparkSession.sparkContext.defaultParallelism))
    width = len(langs) * len(topics)
    held = np.array([x or 0 for x in by_source.agg(*(F.sum(F.col("cells")[i]) for i in range(width))).first()], float).reshape(len(langs), len(topics))
    total = float(held.sum())
    if not total:
        return cells.select("source", "lang_group", "topic_group", F.lit(1.0).alias("factor"), F.lit(1.0).alias("probability")).distinct()
    size = min(targets.size, 1.0) * total

    # as in _within, for the sources
    power, scale = F.pow("total", F.lit(targets.source_power)), 0.0
    while True:
        whole = F.lit(scale) * power >= F.col("total")
        kept, free = by_source.agg(F.sum(F.when(whole, F.col("total")).otherwise(0)), F.sum(F.when(whole, 0).otherwise(power))).first()
        before, scale = scale, max(scale, (size - kept) / free if free else scale)
        if scale <= before * (1 + 1e-12):
            break
    by_source = by_source.withColumn("wanted", F.least("total", F.lit(scale) * power))

    def drawn_with(inner: np.ndarray) -> np.ndarray:
        """Tokens drawn of each language and topic: from cells kept whole, and others."""

        def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    held = np.array(frame["cells"].tolist())
                    part, whole = _drawn(held, frame["wanted"].to_numpy(), inner.ravel())
                    yield pd.DataFrame({"sums": [np.concatenate([(held * whole).sum(0), (held * part * ~whole).sum(0)])]})

        sums = by_source.select("cells", "wanted").mapInPandas(tally, "sums array<double>")
        return np.array(sums.agg(*(F.sum(F.col("sums")[i]) for i in range(2 * width))).first(), float).reshape(2, *held.shape)

    def correction(goal: np.ndarray, whole: np.ndarray, free: np.ndarray) -> np.ndarray:
        """What the factors must change by; cells kept whole don't change with them."""
        by_free = (free > 0) & (goal > whole)
        change = np.divide(np.where(by_free, goal - whole, goal), np.where(by_free, free, whole + free), out=np.ones(len(goal)), where=(whole + free > 0) & (goal > 0))
        return np.clip(change, 0.1, 10)

    lang_shares, topic_shares = _shares(targets.lang, held.sum(1), langs), _shares(targets.topic, held.sum(0), topics)
    lang_goal, topic_goal = _within(lang_shares, held.sum(1), size), _within(topic_shares, held.sum(0), size)
    by_lang, by_topic = np.ones(len(langs)), np.ones(len(topics))
    for _ in range(MAX_ITERATIONS):
        inner = np.outer(by_lang, by_topic)
        whole, free = drawn_with(inner)
        drawn = whole + free
        miss = max(abs(drawn.sum(1) - lang_goal).max(), abs(drawn.sum(0) - topic_goal).max())
        if miss < TOLERANCE * size:
            break
        change = correction(lang_goal, whole.sum(1), free.sum(1))
        by_lang = np.clip(by_lang * change, 1e-9, 1e9)
        by_topic = np.clip(by_topic * correction(topic_goal, whole.sum(0), change @ free), 1e-9, 1e9)
    _log_missed("language", langs, lang_shares, drawn.sum(1))
    _log_missed("topic", topics, topic_shares, drawn.sum(0))
    growth = total / float(drawn.sum())

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                part, _ = _drawn(np.array(frame["cells"].tolist()), frame["wanted"].to_numpy(), inner.ravel())
                yield pd.DataFrame({"source": frame["source"], "cells": frame["cells"], "parts": list(part)})

    kind = dict(by_source.dtypes)["source"]
    names = F.array(*(F.struct(F.lit(a).alias("lang_group"), F.lit(b).alias("topic_group")) for a in langs for b in topics))
    return (
        by_source.select("source", "cells", "wanted")
        .mapInPandas(spread, f"source {kind}, cells array<double>, parts array<double>")
        .select("source", "cells", F.posexplode("parts").alias("at", "probability"), names.alias("names"))
        .where(F.element_at("cells", F.col("at") + 1) > 0)
        .withColumn("name", F.element_at("names", F.col("at") + 1))
        .select("source", "name.lang_group", "name.topic_group", (F.col("probability") * growth).alias("factor"), "probability")
    )


def probabilities(documents: DataFrame, topic: Column, targets: Targets) -> DataFrame:
    """Each row of ``documents`` as a struct ``document``, with its ``tokens``,
    ``factor`` and ``probability``; ``topic`` says what its topic is.

    The sample meets the targets in expectation, as far as that is possible without
    repeating a document. A document without tokens gets its cell's probability, or
    1 if the whole cell has none.
    """
    counted = documents.select(F.struct("*").alias("document"), "source", "lang", topic.alias("topic"), tokens(F.col("text")).alias("tokens"))
    found = cut(weights(counted, targets))
    named = found.select(F.col("source").alias("_source"), F.col("lang_group").alias("_lang"), F.col("topic_group").alias("_topic"), "factor", "probability")
    same = (
        counted["source"].eqNullSafe(F.col("_source"))
        & (_group("lang", targets.lang) == F.col("_lang"))
        & (_group("topic", targets.topic) == F.col("_topic"))
    )
    return (
        counted.join(named, same, "left")
        .withColumn("probability", F.coalesce("probability", F.lit(1.0)))
        .select("document", "tokens", "factor", "probability")
    )


def sample(documents: DataFrame, topic: Column, targets: Targets, seed: int = 0) -> DataFrame:
    """The sampled rows of ``probabilities``. The draw hashes ``doc_id``, so it is
    the same in every run."""
    draw = (F.xxhash64("document.doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))) / F.lit(float(1 << 52))
    return probabilities(documents, topic, targets).where(draw < F.col("probability"))


def text_form(text: Column) -> Column:
    """The form of a text, for corpora that have no topic column: ``note`` below
    1,000 characters, ``article`` below 10,000, else ``long read``."""
    n = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(n < 1_000, "note").when(n < 10_000, "article").otherwise("long read")
