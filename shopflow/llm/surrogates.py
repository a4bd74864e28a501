"""Replace personal data and secrets by keyed surrogates of the same kind and format.

An entity gets the same surrogate wherever it occurs, and two entities never
share one: surrogates are drawn from a keyed hash, compared over the whole
corpus, and drawn again where they clash with each other or with a real entity.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopflow.llm.tables import stored, texts_of

# Forms of address, by the gender they tell.
TITLES = {
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа"],
    "x": ["Dr", "Prof", "Mx"],
}
GENDER = {form: gender for gender, titles in TITLES.items() for title in titles for form in (title, title.upper())}

# Given names and surnames to choose from, by script and gender.
NAMES = {
    ("latin", "m"): ["Adam", "Bruno", "Daniel", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Simon", "Victor"],
    ("latin", "f"): ["Alma", "Clara", "Diana", "Elena", "Flora", "Hanna", "Julia", "Laura", "Marta", "Nora", "Sofia", "Vera"],
    ("latin", "x"): ["Alex", "Andrea", "Charlie", "Jean", "Kim", "Lou", "Noa", "Robin", "Sascha", "Toni"],
    ("latin", "surname"): ["Arden", "Berger", "Castell", "Dorn", "Ferrer", "Garner", "Holm", "Keller", "Lambert", "Marin", "Norden", "Pascal", "Ramsay", "Sander", "Torres", "Walden"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Максим", "Олег"],
    ("cyrillic", "f"): ["Алина", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    ("cyrillic", "x"): ["Валя", "Женя", "Саша", "Шура"],
    ("greek", "m"): ["Αλέξης", "Γιώργος", "Κώστας", "Νίκος", "Πέτρος", "Σπύρος"],
    ("greek", "f"): ["Άννα", "Ελένη", "Ζωή", "Κατερίνα", "Μαρία", "Σοφία"],
    ("greek", "x"): ["Αλέξ", "Κυριακή", "Φώτη"],
    ("greek", "surname"): ["Αγγέλου", "Βασιλείου", "Γεωργίου", "Δήμου", "Ιωάννου", "Λάμπρου", "Νικολάου", "Παύλου"],
    ("cyrillic", "surname"): ["Белых", "Гончар", "Живаго", "Короленко", "Мельник", "Седых", "Ткач", "Черных"],
}

WORD = r"[^\W\d_]"
CAPITALS = "".join(filter(str.isupper, map(chr, range(0x2000))))
NAME = rf"(?=[{CAPITALS}]){WORD}+(?:-{WORD}+)?"
NAME_ALONE = re.compile(rf"(?<!\w){NAME}(?!\w)")
# Each part starts where a word does, so that most of a text is passed over quickly.
ENTITY = re.compile(r"(?<![\w.+-])(?:" + "|".join([
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})",
    r"(?P<ip>(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d))",
    r"(?P<number>(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,5}\)[ .-]?)?(?:\d[ .-])?\d{2,}(?:[ .-](?:\d[ .-])?\d{2,})*(?!\w))",
    r"(?P<credential>(?:AKIA|ASIA)[A-Z0-9]{16}\b)",
    r"(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b)",
    r"(?:[\w.-]*[_.-])?(?i:api[_-]?key|secret|token|password|passwd)[\"']?\s*[=:]\s*[\"']?(?P<secret>[\w+/.-]{8,})",
    rf"(?P<title>{'|'.join(sorted(GENDER, key=len, reverse=True))})\b\.? (?P<name>{NAME}(?: {NAME}){{0,2}})",
]) + ")")
# Digits that make a plain number a phone, card or account number.
LEAST_DIGITS = 9
# Surrogates drawn in the length of the original before longer ones are tried.
SAME_LENGTH = 8


def _lower(text: str) -> str:
    """``text`` in lower case, letter by letter; those that would become two stay."""
    return "".join(low if len(low := char.lower()) == 1 else char for char in text)


def _script(letter: str) -> str:
    return "cyrillic" if "Ѐ" <= letter <= "ӿ" else "greek" if "Ͱ" <= letter <= "Ͽ" or "ἀ" <= letter <= "῿" else "latin"


def mentions(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and normal form of each entity in ``text``.

    Names are taken word by word, so that a full name and its surname alone
    stay recognisable as one person.  A name once met behind a title is found
    anywhere else in the text too.
    """
    found, names = [], {}
    for match in ENTITY.finditer(text):
        kind = match.lastgroup
        if kind == "name":
            words = list(re.finditer(r"\S+", match["name"]))
            for i, word in enumerate(words):
                role = GENDER[match["title"]] if i == 0 and len(words) > 1 else "surname"
                value = _lower(word[0])
                kind = names.setdefault(value, f"{_script(value[0])} {role}")
                found.append((match.start("name") + word.start(), match.start("name") + word.end(), kind, value))
            continue
        value = _lower(match[kind])
        if kind in ("number", "iban"):
            value = re.sub(r"[\W_]", "", value)
            if len(value) < LEAST_DIGITS:
                continue
        found.append((match.start(kind), match.end(kind), kind, value))
    if names:
        ends = [0, *(end for _, end, *_ in found)]
        starts = [*(start for start, *_ in found), len(text)]
        for start, end in zip(ends, starts, strict=True):
            found += [(*word.span(), names[value], value) for word in NAME_ALONE.finditer(text, start, end) if (value := _lower(word[0])) in names]
    yield from sorted(found)


def _luhn(digits: str) -> int:
    """What the last digit lacks for the check sum of card numbers."""
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """A replacement for a normal form: same length and character classes, or a name of the same script and gender.

    When many attempts found no free one, the following are longer.
    """
    seed = int.from_bytes(b"".join(
        hmac.digest(key, f"{kind}\0{value}\0{attempt}\0{i}".encode(), hashlib.sha256) for i in range(1 + len(value) // 32)), "big")

    def draw(count: int) -> int:
        nonlocal seed
        seed, found = divmod(seed, count)
        return found

    if " " in kind:
        script, role = kind.split()
        # Later attempts have more parts, so there is always another name.
        return "-".join(NAMES[script, role if i == 0 else "surname"][draw(len(NAMES[script, role if i == 0 else "surname"]))].lower() for i in range(attempt + 1))
    if kind == "ip":
        if attempt >= SAME_LENGTH:
            return ".".join(str(1 + draw(254)) for _ in range(4))
        return ".".join(str({1: 1 + draw(9), 2: 10 + draw(90), 3: 100 + draw(155)}[len(part)]) for part in value.split("."))
    if kind != "credential":
        value = value[:1] * max(0, attempt - SAME_LENGTH + 1) + value
    fixed = len(value) - value.rfind(".") if kind == "email" else 0
    letters = "abcdef" if re.fullmatch(r"[0-9a-f]+", value) else "abcdefghijklmnopqrstuvwxyz"
    out = [c if i >= len(value) - fixed else str(draw(10)) if c.isdigit() else letters[draw(len(letters))] if c.isalpha() else c
           for i, c in enumerate(value)]
    if kind == "credential":
        out[:4] = value[:4]
    if kind == "iban":
        out[:2] = value[:2]
    if kind == "number" and 13 <= len(value) <= 19 and _luhn(value) == 0:
        out[-1] = "0"
        out[-1] = str(_luhn("".join(out)))
    return "".join(out)


def restored(mention: str, kind: str, replacement: str) -> str:
    """``replacement`` with the letter case and separators of ``mention``."""
    if " " in kind:
        return replacement.upper() if len(mention) > 1 and mention.isupper() else replacement.title()
    if kind in ("number", "iban"):
        rest = iter(replacement)
        replacement = "".join([*(next(rest) if c.isalnum() else c for c in mention), *rest])
    if len(mention) != len(replacement):
        return replacement.upper() if mention.isupper() else replacement
    return "".join(r.upper() if m.isupper() else r for m, r in zip(mention, replacement, strict=True))


def replaced(text: str, known: dict[tuple[str, str], str]) -> str:
    """``text`` with each entity replaced by its surrogate in ``known``."""
    parts, at = [], 0
    for start, end, kind, value in mentions(text):
        parts += [text[at:start], restored(text[start:end], kind, known[kind, value])]
        at = end
    return "".join([*parts, text[at:]])


def _found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(doc, kind, value) for doc, text in zip(frame["doc_id"], frame["text"], strict=True)
                for kind, value in {m[2:] for m in mentions(text)}]
        yield pd.DataFrame(rows, columns=["doc_id", "kind", "value"])


def assign(entities: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, surrogate)`` of distinct ``entities``, no surrogate twice or equal to a real value."""
    def drawn(attempt: int):
        @F.pandas_udf(StringType())
        def draw(kinds: pd.Series, values: pd.Series) -> pd.Series:
            return pd.Series([surrogate(key, k, v, attempt) for k, v in zip(kinds, values, strict=True)], dtype=object)

        return draw("kind", "value")

    taken = entities.select("kind", F.col("value").alias("surrogate"))
    done, waiting, attempt = None, entities, 0
    while True:
        tried = stored(waiting.select("kind", "value", drawn(attempt).alias("surrogate")), "surrogates")
        free = tried.join(taken, ["kind", "surrogate"], "left_anti")
        won = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate")
        won = stored(won, "surrogates")
        done = won if done is None else done.union(won)
        taken = taken.union(won.select("kind", "surrogate"))
        waiting = stored(tried.join(won, ["kind", "value"], "left_anti").select("kind", "value"), "entities")
        attempt += 1
        if waiting.isEmpty():
            return done


@F.pandas_udf(StringType())
def _rewritten(texts: pd.Series, known: pd.Series) -> pd.Series:
    return pd.Series([
        text if pairs is None or text is None else replaced(text, {(p["kind"], p["value"]): p["surrogate"] for p in pairs})
        for text, pairs in zip(texts, known, strict=True)], dtype=object)


def without_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with emails, addresses, numbers, secrets and titled names replaced in ``text``.

    All rows and columns stay, and texts without entities stay as they are,
    null ones too.  The same ``key`` gives the same surrogates, up to clashes.
    """
    found = stored(texts_of(docs).mapInPandas(_found, "doc_id long, kind string, value string"), "mentions")
    surrogates = assign(found.select("kind", "value").distinct(), key)
    known = found.join(surrogates, ["kind", "value"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("kind", "value", "surrogate")).alias("known"))
    joined = docs.join(known, docs["doc_id"].eqNullSafe(known["doc_id"]), "left")
    return joined.select(*(
        _rewritten(docs[c], known["known"]).alias(c) if c == "text" else docs[c] for c in docs.columns))
