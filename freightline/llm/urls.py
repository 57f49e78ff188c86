"""URL filters: allow and block rules first, a weighted vocabulary for the rest.

A rule names a host and the start of a path.  Where no rule fits, an
Aho-Corasick automaton finds all vocabulary terms of the URL in one pass.
Terms count only between characters that are not letters or digits, and each
term once.  One strict term is enough to block; soft terms are harmless alone
and block in numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, start of the path); the longest that fits decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
STRICT = ("adult", "casino", "escort", "hentai", "porn", "spam", "viagra", "warez", "xxx")
SOFT = ("ads", "bet", "bets", "bonus", "cheap", "clicks", "crack", "dating", "free", "gamble", "jackpot", "keygen",
        "lottery", "nude", "payday", "pills", "poker", "sex", "slots", "track", "win")
#: Weight of a strict and a soft term, and the weight that blocks.
STRICT_WEIGHT, SOFT_WEIGHT, LIMIT = 2, 1, 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else NULL."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        text, verdict = F.when(fits, name + start).otherwise(text), F.when(fits, kind).otherwise(verdict)
    return text, verdict


@lru_cache(maxsize=4)
def _automaton(terms: tuple[tuple[str, int], ...]) -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for term, weight in terms:
        a.add_word(term, (term, weight))
    a.make_automaton()
    return a


def _terms(url: str, automaton: ahocorasick.Automaton) -> dict[str, int]:
    url, found = url.lower(), {}
    for end, (term, weight) in automaton.iter(url):
        start = end - len(term) + 1
        if not (url[end + 1:end + 2].isalnum() or (start and url[start - 1].isalnum())):
            found[term] = weight
    return found


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple = RULES,
                strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> DataFrame:
    """id, host, path, rule, verdict, weight and terms of every URL.

    The verdict is that of the longest rule that fits, else of the vocabulary.
    A NULL URL has no host, no terms and is allowed.  Rows are judged one by
    one, without a shuffle; repeated rows stay.
    """
    terms = tuple({**dict.fromkeys(soft, SOFT_WEIGHT), **dict.fromkeys(strict, STRICT_WEIGHT)}.items())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(terms)
        for batch in batches:
            found = [_terms(u or "", automaton) for u in batch.column("url").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array([sum(x.values()) for x in found], pa.int32()),
                 pa.array([",".join(sorted(x)) for x in found], pa.string())], names=["id", "url", "weight", "terms"])

    kind = pages.schema[id_col].dataType.simpleString()
    weighed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")) \
                   .mapInArrow(weigh, f"id {kind}, url string, weight int, terms string")
    host, path = host_and_path(F.col("url"))
    placed = weighed.select("id", host.alias("host"), path.alias("path"), "weight", "terms")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("weight") >= LIMIT, "block").otherwise("allow")
    return placed.select("id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"),
                         "weight", "terms")


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumnRenamed("id", "page_id")
