"""Allow and block URLs by glob rules, all matched at once by a bit-parallel automaton.

A URL is reduced to its host and path.  Each rule is a glob over them; its
states, one a character, are packed side by side with those of all other rules
into 64-bit words.  Reading one byte of a URL moves every rule on with a shift
and two masks (Shift-And): one for states that the byte leads to, one for
states that a wildcard lets wait.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URLS_AT_ONCE = 4096

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """What to do with URLs of ``host`` (lower case) and its subdomains whose path begins with ``path``.

    In both, ``*`` stands for any characters and ``?`` for one; neither
    reaches over the end of the host.  No host stands for every host.
    """

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


class Automaton:
    """The rules as masks over bytes; matches texts of the form ``.host/`` and then the path."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        globs = [(f"*.{rule.host}/" if rule.host else ".*/", f"{rule.path}*") for rule in rules]
        states = sum(len((host + path).encode()) + 1 for host, path in globs)
        step, stay = masks = np.zeros((2, 256, -(-states // 64) * 64), bool)
        inner = np.arange(256) >> 6 == 2  # bytes within a UTF-8 character
        anything, no_slash = np.full(256, True), np.arange(256) != ord("/")
        starts, ends, at = [], [], 0
        for glob in globs:
            starts.append(at)
            for part, wild in zip(glob, (no_slash, anything), strict=True):
                for char in part:
                    if char == "*":
                        stay[wild, at] = True
                    elif char == "?":
                        at += 1
                        step[wild & ~inner, at] = stay[inner, at] = True
                    else:
                        for byte in char.encode():
                            at += 1
                            step[byte, at] = True
            ends.append(at)
            at += 1
        self.step, self.stay = np.packbits(masks, axis=2, bitorder="little").view(np.uint64)
        marks = np.zeros((2, masks.shape[2]), bool)
        marks[0, starts] = marks[1, ends] = True
        self.start, self.end = np.packbits(marks, axis=1, bitorder="little").view(np.uint64)
        self.ends = np.array(ends, np.int64)

    def fits(self, texts: pa.Array) -> np.ndarray:
        """Whether each text (row) fits each rule (column)."""
        texts = texts.cast(pa.binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)
        at, stop = offsets[:-1].copy(), offsets[1:]
        state = np.tile(self.start, (len(texts), 1))
        open_texts = np.flatnonzero(at < stop)
        while len(open_texts):
            held, byte = state[open_texts], data[at[open_texts]]
            moved = held << np.uint64(1)
            moved[:, 1:] |= held[:, :-1] >> np.uint64(63)
            held = moved & self.step[byte] | held & self.stay[byte]
            state[open_texts] = held
            at[open_texts] += 1
            # A rule that fits already can't be lost; without others under way, the rest needs no reading.
            open_texts = open_texts[(held & ~self.end).any(axis=1) & (at[open_texts] < stop[open_texts])]
        return (state[:, self.ends >> 6] >> (self.ends & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def judge(pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    A-Z in lower case; the path goes on to ``?`` or ``#``.  The longest rule that fits
    decides; of equally long ones the one with the longer host, then a blocking
    one.  URLs that fit no rule, null URLs and texts without ``://`` get no rule
    and the ``default``.  Repeated rows stay; no rows give none.
    """
    ranked = sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK, rule.name))
    parts = pages.select(
        "page_id",
        F.coalesce(F.translate(F.regexp_extract("url", ADDRESS, 1), UPPER, LOWER), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", ADDRESS, 2), F.lit("")).alias("path"))
    if not ranked:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    automaton = Automaton(ranked)

    @F.arrow_udf("int")
    def first_fit(texts: pa.Array) -> pa.Array:
        """The number, from 1, of the first rule that fits; null if none does."""
        found = [np.zeros(0, np.int32)]
        for at in range(0, len(texts), URLS_AT_ONCE):
            fits = automaton.fits(texts.slice(at, URLS_AT_ONCE))
            found.append(np.where(fits.any(axis=1), fits.argmax(axis=1) + 1, 0).astype(np.int32))
        number = np.concatenate(found)
        return pa.array(number, mask=number == 0)

    fitted = parts.withColumn("number", F.when(F.col("host") != "", first_fit(F.concat(F.lit("."), "host", F.lit("/"), "path"))))
    return fitted.select(
        "page_id", "host", "path",
        F.try_element_at(F.lit([rule.name for rule in ranked]), "number").alias("rule"),
        F.coalesce(F.try_element_at(F.lit([rule.verdict for rule in ranked]), "number"), F.lit(default)).alias("verdict"))
