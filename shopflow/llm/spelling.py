"""Group spelling variants: words that differ from a much more frequent one in one letter.

The nodes of two tries are numbered: one of all words, one of all words
reversed.  A word cut at some place is then a pair of integers, the node of its
beginning and the node of its end.  Leaving out the letter at the cut gives the
pair that the word has in common with exactly those words that hold another
letter there, or none.  So equal pairs give the exact neighbours, and no
words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import stored, texts_of
from shopflow.llm.url_rules import LOWER, UPPER

LETTERS = "[A-Za-zÀ-ÿ]+"
# Beginnings this short are numbered by their letters, longer ones in the task that holds all words with the same three.
SHORT = 3
# How a pair comes from a word: the whole word, or the word without a letter.  Leaving out
# either of two equal neighbours gives the same word, so only the first counts as a shorter word.
WHOLE, WITHOUT, WITHOUT_REPEATED = 0, 1, 2

NODES = "id long, n long, word string, heads array<long>"
PAIRS = "head long, tail long, id long, n long, kind int"


def words_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` of every run of Latin letters in the texts, A-Z in lower case; null texts have none."""
    runs = texts_of(docs).select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    ascii_only = F.octet_length("run") == F.char_length("run")
    return runs.select("doc_id", F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word"))


class Trie:
    """Numbers the nodes of a trie while its words come by, those with a common beginning together."""

    def __init__(self) -> None:
        self.number = TaskContext.get().partitionId() << 40
        self.last, self.path = "", []

    def nodes(self, word: str) -> list[int]:
        """The nodes on the way to ``word``, from the root on."""
        shared = next((i for i, (a, b) in enumerate(zip(self.last, word, strict=False)) if a != b), min(len(self.last), len(word)))
        path = self.path[:shared + 1]
        for depth in range(len(path), len(word) + 1):
            if depth <= SHORT:
                path.append(-1 - sum(ord(char) + 1 << 21 * i for i, char in enumerate(word[:depth])))
            else:
                path.append(self.number)
                self.number += 1
        self.last, self.path = word, path
        return path


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task side: add the nodes of each word's beginnings."""
    trie = Trie()
    for batch in batches:
        heads = [trie.nodes(word) for word in batch["word"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["n"], batch["word"], pa.array(heads, pa.list_(pa.int64()))],
                                         ["id", "n", "word", "heads"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task side: the pairs of each word, cut at every place, whole and without the next letter."""
    trie = Trie()
    for batch in batches:
        heads, tails, kinds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        words = batch["word"].to_pylist()
        for word, nodes in zip(words, batch["heads"], strict=True):
            head, tail = nodes.values.to_numpy(), np.array(trie.nodes(word[::-1])[::-1], np.int64)
            heads += [head, head[:-1]]
            tails += [tail, tail[1:]]
            repeated = [False, *(a == b for a, b in zip(word, word[1:], strict=False))]
            kinds += [np.full(len(head), WHOLE), np.where(repeated, WITHOUT_REPEATED, WITHOUT)]
        size = [2 * len(word) + 1 for word in words]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(heads)), pa.array(np.concatenate(tails)), pa.array(np.repeat(batch["id"].to_numpy(), size)),
             pa.array(np.repeat(batch["n"].to_numpy(), size)), pa.array(np.concatenate(kinds).astype(np.int32))],
            ["head", "tail", "id", "n", "kind"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``(id, word, n)`` with near words, their number and the best: ``(id, n_near, best)``.

    Near words differ in exactly one letter inserted, left out or replaced.
    ``best`` holds the largest ``n`` and, among those, the smallest id.  A
    pair has one whole word at most and otherwise one word for each letter of
    the alphabet, so no group grows with the vocabulary.
    """
    by_start = vocabulary.select("id", "n", "word").repartition(F.left("word", F.lit(SHORT))).sortWithinPartitions("word")
    heads = by_start.mapInArrow(_heads, NODES)
    by_end = heads.repartition(F.left(F.reverse("word"), F.lit(SHORT))).sortWithinPartitions(F.reverse("word"))
    groups = (by_end.mapInArrow(_pairs, PAIRS).groupBy("head", "tail")
              .agg(F.collect_list(F.struct("id", "n", "kind")).alias("held")).where(F.size("held") > 1))
    each = groups.select("held", F.explode("held").alias("own"))

    def near(other: F.Column) -> F.Column:
        kinds = other["kind"] + F.col("own.kind")
        return (other["id"] != F.col("own.id")) & ((kinds == WHOLE + WITHOUT) | (F.least(other["kind"], F.col("own.kind")) > WHOLE))

    found = each.select("own.id", F.filter("held", near).alias("near")).where(F.size("near") > 0)
    best = F.array_max(F.transform("near", lambda other: F.struct(other["n"].alias("n"), (-other["id"]).alias("minus_id"))))
    return (found.select("id", F.size("near").alias("found"), best.alias("best"))
            .groupBy("id").agg(F.sum("found").alias("n_near"), F.max("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``(id, root)`` from ``(id, form)``: where following forms ends.  Each round doubles the steps followed."""
    roots = stored(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        further = roots.toDF("root", "further")
        moved = stored(roots.join(further, "root", "left").select("id", "root", "further"), "roots")
        if moved.where("further is not null").isEmpty():
            return roots
        roots = moved.select("id", F.coalesce("further", "root").alias("root"))


def variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The distinct ``word`` values with their more frequent forms: ``(word, form, root, n, n_near, form_n)``.

    Words with fewer letters or occurrences (``n``) are left out, and null ones.
    ``form`` is the near word with the largest ``n`` (of several the smallest
    in code-point order), if that is ``times`` the word's own or more, else null; ``form_n``
    is its ``n``.  ``root`` is the last word reached by following forms.  No rows give none.
    """
    counted = stored(words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= least_count), "word-counts")
    # Ids in code-point order, so that the smallest id is the smallest word.
    vocabulary = stored(counted.repartitionByRange("word").sortWithinPartitions("word")
                        .select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary")
    near = stored(vocabulary.join(near_words(vocabulary), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.n") >= times * F.col("n"), -F.col("best.minus_id")).alias("form")), "near-words")
    roots = _roots(near.where("form is not null"))
    forms = vocabulary.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    ends = roots.join(vocabulary.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return near.join(forms, "form", "left").join(ends, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
