"""URL filter with many pattern rules and few regular expressions per URL.

Every rule is indexed under the rarest of its literal tokens, counted over the
URLs at hand.  A URL's own tokens fetch the rules that could match, and only
those run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs over host and path; ``tokens`` are whole tokens that every match holds."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool

    @classmethod
    def for_site(cls, verdict: str, name: str) -> Rule:
        """Fits the host of ``name`` and its subdomains where the path starts with that of ``name``."""
        tokens = tuple(m[0] for m in re.finditer(TOKEN, name) if m.end() < len(name))
        return cls(name, verdict, rf"\A(?:[^/]*\.)?{re.escape(name)}", tokens, True)

    @classmethod
    def for_host_word(cls, verdict: str, word: str) -> Rule:
        """Fits hosts that hold ``word`` between characters other than letters and digits."""
        return cls(word, verdict, rf"\A(?:[^/]*[^a-z0-9/])?{re.escape(word)}(?![a-z0-9])", (word,), False)


SITE_RULES = (
    Rule.for_site("allow", "com/"),
    Rule.for_site("block", "example.com/en/"),
    Rule.for_site("allow", "www.example.com/en/"),
    Rule.for_site("block", "net/es/"),
    Rule.for_site("block", "net/fr/"),
)

# Host words of sites with gambling, adult or spam pages.
BLOCKED_WORDS = "adult bet bets betting casino escort gambling pharmacy pills poker porn sex slots spam viagra xxx".split()
RULES = SITE_RULES + tuple(Rule.for_host_word("block", word) for word in BLOCKED_WORDS)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters lower-cased) and path; both empty for null or without ``://``."""
    _, scheme_end, rest = (url or "").partition("://")
    if not scheme_end:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), path


def token_counts(pages: DataFrame, rules: Iterable[Rule], url: str = "url") -> dict[str, int]:
    """In how many URLs each token of the rules occurs."""
    known = F.array(*[F.lit(token) for token in sorted({t for rule in rules for t in rule.tokens})])
    tokens = F.regexp_extract_all(F.concat(F.col(url), F.lower(F.col(url))), F.lit(f"({TOKEN})"))
    counted = pages.select(F.explode(F.array_intersect(tokens, known)).alias("token")).groupBy("token").count()
    return {row["token"]: row["count"] for row in counted.collect()}


class RuleIndex:
    """Rules by their rarest token.  A rule without a token is tried on every URL."""

    def __init__(self, rules: Iterable[Rule], counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[Rule, re.Pattern]]] = defaultdict(list)
        for rule in rules:
            token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
            self.by_token[token].append((rule, re.compile(rule.pattern)))

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """(site rule or None, verdict).  The longest site rule wins; without one, any word rule blocks."""
        address = host + path
        tokens = {"", *re.findall(TOKEN, address)} & self.by_token.keys()
        fitting = [rule for t in tokens for rule, pattern in self.by_token[t] if pattern.match(address)]
        if sites := [rule for rule in fitting if rule.site]:
            longest = max(sites, key=lambda rule: len(rule.name))
            return longest.name, longest.verdict
        return None, "block" if any(rule.verdict == "block" for rule in fitting) else "allow"


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(key, host, path, rule, verdict) per row; a null or malformed URL is allowed."""
    index = RuleIndex(rules, token_counts(pages, rules, url))
    chosen = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [split_url(u) for u in batch.column(1).to_pylist()]
            columns = zip(*[(*place, *index.judge(*place)) for place in places]) if places else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.string()) for c in columns]], names=["key", "host", "path", "rule", "verdict"]
            )

    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(judge, f"key {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, site rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet")).withColumnRenamed("key", "page_id")
