"""URL filtering with pattern rules indexed by their rarest literal token.

A URL is cut into tokens (runs of letters and digits). Every rule must contain
at least one literal token; it is filed under the one that the fewest URLs hold.
A URL then runs the regular expressions of only those rules that are filed under
one of its own tokens, so cost follows the matches, not the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from hitcast.session import table_path

#: Rules are sent to every executor; more than this is refused. About 200 MB.
MOST_RULES = 1_000_000
_TOKEN, _TOKEN_BYTES = re.compile(r"[a-z0-9]+"), re.compile(rb"[a-z0-9]+")


def _tokens(host: str, path: str) -> set[str]:
    return {token.decode() for part in (host, path) for token in _TOKEN_BYTES.findall(part.encode().lower())}


@dataclass(frozen=True)
class Rule:
    """A pattern over ``host/path``, the tokens every match holds, and the verdict; the highest rank wins."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: tuple[int, int]


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for ``host``, all its subdomains, and paths that start with ``path``. Longer rules win.

    The last token of the path may be the start of a longer one in a URL, so only
    tokens that end inside the rule serve to find it.
    """
    whole = _tokens(host, re.sub(r"[A-Za-z0-9]+$", "", path))
    return Rule(host + path, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(sorted(whole)), verdict, (1, len(host + path)))


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for URLs whose host or path holds ``word`` (lower case) between separators; site rules go before it."""
    return Rule(word, rf"(?ias).*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", tuple(_TOKEN.findall(word)), verdict,
                (0, len(word)))


SITE_RULES = (
    site_rule("allow", "org"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)
#: Words that mark link farms, drug spam, gambling and adult sites.
BLOCKED_WORDS = (
    "adult", "betting", "casino", "cheap-meds", "cheap-pills", "click-farm", "escort", "free-money", "gambling",
    "link-farm", "payday-loan", "poker", "porn", "replica-watches", "sex", "spam", "spam-farm", "viagra", "xxx",
)


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) after ``://`` and the path up to a query or fragment; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    place = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = place.partition("/")
    return host.encode().lower().decode(), slash + path


def token_counts(urls: DataFrame, url: str, tokens: Iterable[str]) -> dict[str, int]:
    """How many URLs hold each of some rule tokens; at most one row per token reaches the driver."""
    wanted = frozenset(tokens)

    def held(batch: pa.Array) -> pa.Array:
        return pa.array([sorted(_tokens(*host_and_path(u.as_py())) & wanted) for u in batch], pa.list_(pa.string()))

    found = urls.select(F.explode(arrow_udf(held, "array<string>")(url)).alias("token"))
    return {row["token"]: row["count"] for row in found.groupBy("token").count().collect()}


def index_rules(rules: Iterable[Rule], counts: dict[str, int]) -> dict[str, list[tuple[re.Pattern, Rule]]]:
    """The rules by their rarest token (ties: the longest, then the first), each with its compiled pattern."""
    index = defaultdict(list)
    for rule in rules:
        if not rule.tokens:
            raise ValueError(f"rule {rule.name!r} has no literal token to file it under")
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), -len(t), t))].append((re.compile(rule.pattern), rule))
    return dict(index)


def judge(url: str | None, index: dict[str, list[tuple[re.Pattern, Rule]]]) -> tuple[str, str, Rule | None]:
    """Host, path and the winning rule of one URL."""
    host, path = host_and_path(url)
    found = [rule for token in _tokens(host, path) for pattern, rule in index.get(token, ())
             if pattern.match(host + path)]
    return host, path, max(found, key=lambda r: (r.rank, r.name), default=None)


def filter_urls(urls: DataFrame, rules: Iterable[Rule], url: str = "url") -> DataFrame:
    """``urls`` with a column ``judged``: a struct of ``host, path, rule, kind, verdict``.

    ``rule`` names the winning rule and ``kind`` tells ``site`` from ``word``
    rules; without a match both are null and the verdict is ``allow``. A null URL,
    or one without ``://``, has an empty host and path and matches nothing. A
    column ``judged`` of the input is replaced; all others stay.
    """
    rules = tuple(rules)
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} can be sent to every executor")
    counts = token_counts(urls, url, {token for rule in rules for token in rule.tokens})
    shared = urls.sparkSession.sparkContext.broadcast(index_rules(rules, counts))

    def judged(batch: pa.Array) -> pa.Array:
        index = shared.value
        rows = [judge(u.as_py(), index) for u in batch]
        return pa.array([{"host": host, "path": path, "rule": rule and rule.name,
                          "kind": rule and ("site" if rule.rank[0] else "word"),
                          "verdict": rule.verdict if rule else "allow"} for host, path, rule in rows],
                        pa.struct([(c, pa.string()) for c in ("host", "path", "rule", "kind", "verdict")]))

    udf = arrow_udf(judged, "struct<host: string, path: string, rule: string, kind: string, verdict: string>")
    return urls.withColumn("judged", udf.asNondeterministic()(F.col(url)))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL: the longest site rule that fits, else the blocked words."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    judged = filter_urls(pages, SITE_RULES + tuple(map(word_rule, BLOCKED_WORDS)))
    return judged.select(
        "page_id", "judged.host", "judged.path", F.when(F.col("judged.kind") == "site", F.col("judged.rule")).alias("rule"),
        "judged.verdict", F.when(F.col("judged.kind") == "word", F.col("judged.rule")).alias("blocked_word"))
