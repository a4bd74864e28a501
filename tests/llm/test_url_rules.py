"""URL rules against plain string comparison, regular expressions and SQL."""

from __future__ import annotations

import random
import re

import duckdb
import pytest

from shopflow.llm.queries import JUDGED_PAGES_SQL, judged_pages
from shopflow.llm.url_rules import Rule, judge
from tests.conftest import data_dir


def slow_fit(rule: Rule, host: str, path: str) -> bool:
    """A regular expression over host and path for one rule."""
    def pattern(glob: str, char: str) -> str:
        return "".join({"*": f"{char}*", "?": char}.get(c, re.escape(c)) for c in glob)

    return bool(host and re.fullmatch(f"(?s)(.*\\.)?{pattern(rule.host, '[^/]')}" if rule.host else ".*", host)
                and re.match(f"(?s){pattern(rule.path, '.')}", path))


def test_many_rules_with_wildcards(spark):
    rng = random.Random(4)
    def text(chars: str, most: int) -> str:
        return "".join(rng.choice(chars) for _ in range(rng.randrange(most)))

    rules = [Rule(text("ab.é*?", 5), "/" * rng.randrange(2) + text("ab/é*?", 6), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = [(i, f"http://{text('ab.é', 7)}{rng.choice(['/', ''])}{text('ab/é', 9)}{rng.choice(['', '?ab', '#/ab'])}") for i in range(600)]
    rows = judge(spark.createDataFrame(urls, "page_id long, url string"), rules, "none").collect()
    assert len(rows) == len(urls)
    for row in rows:
        names = {r.name for r in rules if slow_fit(r, row.host, row.path)}
        longest = {name for name in names if len(name) == max(map(len, names))}
        assert row.rule in longest if names else (row.rule, row.verdict) == (None, "none"), (row, longest)


def test_odd_urls(spark):
    urls = [(1, None), (2, ""), (3, "no address"), (4, "HTTP://WWW.Shop.COM/En/?q=/x"), (5, "http://shop.com"), (5, "http://shop.com"),
            (6, "http://community.org/"), (None, "ftp://a.com/" + "x" * 200_000), (7, "http://evil.org/x.com/"), (8, "://com/a://b")]
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in urls], "page_id long, url string, host string, rule string")
    rows = judge(pages, [Rule("com", "/", "block"), Rule("shop.com", "", "block")]).collect()
    got = {(r.page_id, r.host, r.path[:5], r.rule, r.verdict) for r in rows}
    assert len(rows) == 10 and got == {
        (1, "", "", None, "allow"), (2, "", "", None, "allow"), (3, "", "", None, "allow"),
        (4, "www.shop.com", "/En/", "shop.com", "block"), (5, "shop.com", "", "shop.com", "block"),
        (6, "community.org", "/", None, "allow"), (None, "a.com", "/xxxx", "com/", "block"),
        (7, "evil.org", "/x.co", None, "allow"), (8, "com", "/a://", "com/", "block")}
    assert judge(pages.limit(0), [Rule("com", "/", "block")]).collect() == []
    assert {r.verdict for r in judge(pages, [], "block").collect()} == {"block"}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_pages_meet_sql(spark, scale):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{data_dir(scale)}/pages.parquet')")
    def key(row) -> str:
        return str(tuple(row))

    assert sorted(map(key, judged_pages(spark, data_dir(scale)).collect())) == sorted(map(key, con.sql(JUDGED_PAGES_SQL).fetchall()))
