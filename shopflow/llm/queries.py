"""The operators applied to whole tables: functions of ``(spark, folder)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import codes, context_tree, divergence, merges, packing, postings, simhash, suffixes, surrogates, token_files, url_rules
from shopflow.llm.tables import table
from shopflow.session import job_folder

# Names the setting that holds the key of the surrogates; without it each run draws its own.
SURROGATE_KEY = "spark.shopflow.surrogateKey"

# Sites and sections to crawl or to leave out; the longest rule that fits decides.
URL_RULES = [
    url_rules.Rule("com", "/", url_rules.ALLOW),
    url_rules.Rule("example.com", "/en/", url_rules.BLOCK),
    url_rules.Rule("www.example.com", "/en/", url_rules.ALLOW),
    url_rules.Rule("net", "/es/", url_rules.BLOCK),
    url_rules.Rule("net", "/fr/", url_rules.BLOCK),
]

# DuckDB SQL of ``judged_pages``.
JUDGED_PAGES_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
  SELECT page_id,
         coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages),
best AS (
  SELECT p.page_id, max_by(struct_pack(name := r.host || r.path, verdict := r.verdict), length(r.host || r.path)) AS rule
  FROM parts p JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
  GROUP BY p.page_id)
SELECT p.page_id, p.host, p.path, b.rule.name AS rule, coalesce(b.rule.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN best b ON p.page_id = b.page_id
"""


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> bytes:
    return (spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)).encode()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 4096 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end=1, capacity=4096)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids as token files, and describe what they read back."""
    files = job_folder(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"), end=0)
    return token_files.read_tokens(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, its text with surrogates for personal data and secrets."""
    return surrogates.without_personal_data(table(spark, folder, "documents"), surrogate_key(spark))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a context-tree model of nine in ten of them."""
    return context_tree.scores(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return postings.nearest(table(spark, folder, "embeddings"), every=20, count=20)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return codes.near_duplicates(table(spark, folder, "embeddings"), least=0.93)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, its text without passages of 50 words or more that occurred before."""
    return suffixes.without_repeats(table(spark, folder, "documents"), words=50)


def round_trip_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by merge replay, decode it again, and give hashes of both."""
    return merges.round_trip(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 3 bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, bits=3)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words each favours."""
    return divergence.audit(table(spark, folder, "documents"), least_docs=3, top=200)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule its URL fits and whether it is allowed."""
    return url_rules.judge(table(spark, folder, "pages"), URL_RULES)
