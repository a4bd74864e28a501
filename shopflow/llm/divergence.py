"""Audit how far the sources of a language differ in the words they use.

A source's share of each term is set against another source's, or against the
whole language's, and the differences are weighed and summed.  The shares depend
on counts alone, so terms with equal counts need not be told apart: for each
source and count a bitmap marks the terms with that count.  Two bitmaps
ANDed give the number of terms in a joint cell, and a cell's weight is computed
once.  Terms that a source lacks have no bitmap; their cells are what the others
leave over.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import stored

# Letters A-Z and everything beyond ASCII; the text is lower-cased before.
TERM = re.compile(rb"[^\x00-\x60\x7B-\x7F]+")
GAP = re.compile(rb"[\x00-\x60\x7B-\x7F]")
# Bytes of text cut into terms at once, and terms counted before they are passed on.
STRETCH = 1 << 20
COUNTED = 400_000
# Shares are whole parts of this number.
WHOLE = 10**9
# Terms of one bitmap, and pairs of bitmaps ANDed at once.
BITS = 64
PAIRS_AT_ONCE = 1 << 21

COUNTS = "lang string, source string, term string, n long, docs long"
SUMS = "lang string, source string, item string, value long"


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a stretch at a time."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + STRETCH)
        stop = gap.start() if gap else len(text)
        yield TERM.findall(text, at, stop)
        at = stop


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task side: each group's terms, their occurrences and documents."""
    count: defaultdict[tuple, Counter] = defaultdict(Counter)
    docs: defaultdict[tuple, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in count.items():
            held = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(list(terms), pa.binary()).cast(pa.string()),
                 pa.array(list(terms.values()), pa.int64()), pa.array([held[term] for term in terms], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        count.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
            own: set[bytes] = set()
            for terms in _terms(text.as_py().encode().lower()):
                count[lang, source].update(terms)
                own.update(terms)
            docs[lang, source].update(own)
        if sum(map(len, count.values())) > COUNTED:
            yield from rows()
    yield from rows()


def _share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(WHOLE * (n + 1) / total)``, exact for up to 9e13 occurrences."""
    high, rest = np.divmod((n + 1) * 10**5, total)
    return 1 + high * 10**4 + rest * 10**4 // total


def _weight(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _pair_sums(totals: dict[str, dict[str, int]]):
    """Task side: what this task's terms add to the weight of each pair of a language's sources.

    Counted from the weight that a pair has where neither source holds a term,
    which needs no bitmap.
    """
    def add(lang: str, rows: pa.RecordBatch, sums: np.ndarray) -> None:
        held = rows["counts"]
        names = {source: i for i, source in enumerate(totals[lang])}
        total = np.array(list(totals[lang].values()), np.int64)
        none = _share(np.zeros(len(total), np.int64), total)
        parts = held.flatten()
        source = np.array([names[name] for name in parts.field("source").to_pylist()], np.int64)
        bit = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy()))
        n = parts.field("n").to_numpy()
        # One bitmap for each source and count.
        order = np.lexsort((n, source))
        source, n, bit = source[order], n[order], bit[order]
        first = np.flatnonzero(np.r_[True, (source[1:] != source[:-1]) | (n[1:] != n[:-1])])
        bits = np.bitwise_or.reduceat(np.uint64(1) << bit.astype(np.uint64), first)
        source, n = source[first], n[first]
        p, base = _share(n, total[source]), _weight(none[:, None], none[None, :])
        # As if the other source held none of these terms ...
        size = np.bitwise_count(bits).astype(np.int64)[:, None]
        np.add.at(sums, source, size * (_weight(p[:, None], none[None, :]) - base[source]))
        np.add.at(sums.T, source, size * (_weight(none[None, :], p[:, None]) - base.T[source]))
        # ... and put right where it does.
        step = max(1, PAIRS_AT_ONCE // len(bits))
        for at in range(0, len(bits), step):
            joint = np.bitwise_count(bits[at:at + step, None] & bits[None, :])
            a, b = np.nonzero(joint)
            terms, a = joint[a, b].astype(np.int64), a + at
            s, t = source[a], source[b]
            np.add.at(sums, (s, t), terms * (_weight(p[a], p[b]) - _weight(p[a], none[t]) - _weight(none[s], p[b]) + base[s, t]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            starts = np.flatnonzero(np.r_[True, langs[1:] != langs[:-1]]).tolist() if len(langs) else []
            for start, stop in zip(starts, [*starts[1:], len(langs)], strict=True):
                lang = langs[start]
                if lang not in sums:
                    sums[lang] = np.zeros((len(totals[lang]),) * 2, np.int64)
                for at in range(start, stop, BITS):
                    add(lang, batch.slice(at, min(BITS, stop - at)), sums[lang])
        for lang, values in sums.items():
            names = list(totals[lang])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * values.size), pa.array(np.repeat(np.array(names, object), len(names))), pa.array(names * len(names)),
                 pa.array(values.ravel())], ["lang", "source", "item", "value"])

    return summed


def _share_column(n: Column, total: Column) -> Column:
    """``_share`` of columns, in decimals wide enough for any count."""
    return F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)"), total.cast("decimal(19,0)")) + 1


def _weight_column(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Rank, for each source of a language, the sources it differs from and the terms it favours.

    Returns ``(lang, source, part, item, value, rank)``.  Null text, language and source
    count as empty.  A language keeps the terms found in ``least_docs`` of its
    documents or more.  A share is ``p = 1 + floor(1e9 * (count + 1) / (N + V))``, with
    ``N`` occurrences of the ``V`` kept terms, and ``(p - q)**2 / q``, rounded down, weighs two shares.
    Part ``pair`` has every other source with the weights of all kept terms summed (0 without
    any); part ``term`` the ``top`` terms whose share is larger than in the language.

    The list of groups goes to every task; the result has a row for each pair of
    them, so they are few beside it.  No rows give none.
    """
    rows = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = (rows.mapInArrow(_counted, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("docs").alias("docs"), F.sum("n").alias("n"))
              .where(F.col("docs") >= least_docs).drop("docs"))
    kept = stored(counts, "kept-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_n"))
    held = kept.select("lang", "term", F.col("n").alias("lang_term_n"), F.inline("counts"))
    groups = stored(rows.select("lang", "source").distinct()
                    .join(held.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left")
                    .join(languages, "lang", "left").na.fill(0, ["source_n", "terms", "lang_n"]), "groups")
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.orderBy("lang", "source").collect():
        totals[row.lang][row.source] = row.source_n + row.terms

    # Frequent terms side by side: rare ones then share few counts, and so few bitmaps.
    sorted_terms = kept.repartitionByRange("lang", F.desc("n"), "term").sortWithinPartitions("lang", F.desc("n"), "term")
    sums = sorted_terms.select("lang", "counts").mapInArrow(_pair_sums(dict(totals)), SUMS).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    size = F.col("source_n") + F.col("terms")
    none = F.when(size > 0, _share_column(F.lit(0), size)).otherwise(1)
    one = groups.select("lang", "source", "terms", none.alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), none.alias("q"))
    pairs = (one.join(other, "lang").where(F.col("source") != F.col("item")).join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("terms") * _weight_column(F.col("p"), F.col("q")) + F.coalesce("value", F.lit(0))).alias("value")))

    p, q = _share_column(F.col("n"), size), _share_column(F.col("lang_term_n"), F.col("lang_n") + F.col("terms"))
    shares = (held.join(groups, ["lang", "source"])
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
              .where("p > q").select("lang", "source", "part", "item", _weight_column(F.col("p"), F.col("q")).alias("value")))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", ranked).union(shares.select("*", ranked).where(F.col("rank") <= top))
