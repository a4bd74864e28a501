"""Token ids of whole texts, encoding each distinct word of a block once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MARK = "\0"
WHITE = r"\s\v\x1c-\x1f\x85\pZ"
# A word of its own, set behind others to find where their ids end.
BEHIND = " \x02"
# Words encoded at once, and words remembered by a process.
WORDS_AT_ONCE = 2_000
REMEMBERED = 300_000


@cache
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file, loaded once a process; special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True
    return loaded


def words_of(texts: pa.Array) -> pa.ListArray:
    """Each text cut at every space or line break after a word; the parts join to the text.

    Word-splitting tokenizers start a new word there.  Where white space
    follows white space they may not, so texts with such runs are cut with a
    slower pattern that leaves the runs whole.
    """
    runs = pc.match_substring_regex(texts, f"[{WHITE}][ \n]")
    marked = pc.replace_substring(pc.replace_substring(texts, " ", f"{MARK} "), "\n", f"{MARK}\n")
    if pc.any(runs).as_py():
        slow = pc.replace_substring_regex(pc.if_else(runs, texts, ""), f"([^{WHITE}])([ \n])", rf"\1{MARK}\2")
        marked = pc.if_else(runs, slow, marked)
    if pc.any(pc.match_substring(texts, MARK)).as_py():
        return pa.array([[t] if MARK in t else m.split(MARK) for t, m in zip(texts.to_pylist(), marked.to_pylist(), strict=True)])
    return pc.split_pattern(marked, MARK)


@cache
def _memory(coder: object) -> dict[str, bytes]:
    """Ids of words that this process has met repeatedly."""
    return {}


@cache
def ignores_case(path: str) -> bool:
    """Whether a tokenizer lower-cases texts itself."""
    return "Lowercase()" in str(tokenizer(path).normalizer)


def _apart(path: str, texts: list[str]) -> Iterator[bytes]:
    for text in tokenizer(path).encode_batch_fast(texts, add_special_tokens=False):
        yield array("I", text.ids).tobytes()


def _in_one(path: str, texts: list[str]) -> Iterator[bytes]:
    """As ``_apart``, for words as ``words_of`` cuts them: all in one text, a mark behind each."""
    one = tokenizer(path).encode_batch_fast([BEHIND, "".join(text + BEHIND for text in texts)], add_special_tokens=False)
    mark, ids = (np.array(text.ids, np.uint32) for text in one)
    stop = np.flatnonzero(ids == mark[-1]) + 1 if len(mark) else mark
    if len(stop) != len(texts):  # this tokenizer does not tell the mark from the words
        yield from _apart(path, texts)
        return
    raw, start = ids.tobytes(), 0
    for end in (4 * stop).tolist():
        yield raw[start:end - 4 * len(mark)]
        start = end


def forget() -> None:
    """Free what this process remembers of tokenizers: workers outlive the query that they served."""
    _memory.cache_clear()
    tokenizer.cache_clear()
    pa.default_memory_pool().release_unused()


def library_ids(path: str, texts: list[str]) -> Iterator[bytes]:
    """The ids that the tokenizer in a file gives to each text.

    Calls for single words cost more than their encoding, so words that a mark
    can't change are encoded many at once.
    """
    for at in range(0, len(texts), WORDS_AT_ONCE):
        some = texts[at:at + WORDS_AT_ONCE]
        plain = [text[:1] in (" ", "\n") and not text[-1].isspace() and BEHIND[-1] not in text for text in some]
        joined = _in_one(path, [text for text, fits in zip(some, plain, strict=True) if fits])
        single = _apart(path, [text for text, fits in zip(some, plain, strict=True) if not fits])
        for fits in plain:
            yield next(joined if fits else single)


def _encoded(words: pa.DictionaryArray, coder: Callable, path: str) -> list[bytes]:
    """The ids of each word in the dictionary, as unsigned 32-bit integers."""
    known = _memory((coder, path))
    texts = words.dictionary.to_pylist()
    coded = [known.get(text) for text in texts]
    new = [i for i, ids in enumerate(coded) if ids is None]
    often = np.bincount(words.indices.to_numpy(), minlength=len(texts))
    for i, ids in zip(new, coder(path, [texts[i] for i in new]), strict=True):
        coded[i] = ids
        if often[i] > 1 and len(known) < REMEMBERED:
            known[texts[i]] = ids
    return coded


def encode(texts: pa.Array, path: str, coder: Callable = library_ids) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` in a row (unsigned 32-bit), and where each text's end.

    ``coder`` gives the ids of a list of words by the tokenizer file ``path``.
    """
    if coder is library_ids and ignores_case(path):
        texts = pc.ascii_lower(texts)  # fewer different words
    words = words_of(texts)
    parts = words.flatten().dictionary_encode()
    coded = _encoded(parts, coder, path)
    ends = np.cumsum([0, *map(len, coded)]) // 4
    ids = np.frombuffer(b"".join(coded), np.uint32)
    taken = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)).take(parts.indices)
    offsets = taken.offsets.to_numpy()
    return taken.flatten().to_numpy(), offsets[words.offsets.to_numpy()[1:] - words.offsets[0].as_py()] - offsets[0]
