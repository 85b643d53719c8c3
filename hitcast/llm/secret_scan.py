"""Secrets in text: known forms by pattern, and others by a conditional random field.

Three patterns find assignments of passwords and keys, access key ids and long
hexadecimal strings. A linear-chain conditional random field then looks at every
other string of letters and digits that could be a credential: its tokens are
tagged as beginning, inside or outside a secret, by their shape, the words
around them and what else the file holds, and decoded with the Viterbi
algorithm. It learns from a sample of the same texts, in which strings found by
the patterns are the secrets and others are not, unless they are assigned to the
name of a secret; those are left out. Texts with and
without such secrets are sampled apart, so rare secrets are learned from too.
Made-up lines add assignments under names that no pattern knows, and ordinary words
that follow such names in prose ("the key: understanding").
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from hitcast.llm.groups import cut_lineage
from hitcast.session import table_path

#: Pattern, the group whose length counts, and its least length. An ASCII letter of the first stands for both cases.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

#: Different texts learned from, and strings taken from them.
SAMPLE_TEXTS, SAMPLE_STRINGS = 4000, 6000
#: Up to one in so many of them has a secret that a pattern finds, however rare those are.
SECRET_PART = 4
#: Made-up lines with a secret, and as many without.
MADE_LINES = 400
#: Names of secrets, as whole words or at the end of one.
_NAME = r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|auth|bearer|credentials?|private)(?![A-Za-z])"
#: Strings that could be secrets: 8 characters or more without a blank, with a digit or after the name of a secret.
_STRING = re.compile(r"(?<![A-Za-z0-9+/_.=~-])(?=[A-Za-z+/_.=~-]*[0-9])[A-Za-z0-9+/_.=~-]{8,}")
_NAMED = re.compile(_NAME + r"""[^A-Za-z0-9]{1,8}(?<![+/_.~-])([A-Za-z0-9][A-Za-z0-9+/_.=~-]{7,})""", re.I | re.A)
#: Every name holds one of these; looking for them first is faster than the pattern.
_PARTS = ("pass", "pwd", "secret", "token", "key", "auth", "bearer", "credential", "private")
_TOKEN = re.compile(r"[A-Za-z0-9]+")
_WORD_BEFORE = re.compile(r"([A-Za-z_]+)[^A-Za-z_]*$")
#: What follows a word in prose.
_GOES_ON = re.compile(r"[ ,;-]+[A-Za-z]")
_SECRET_WORDS = re.compile(_NAME, re.I)
OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every match that is long enough, by kind."""
    return [(kind, m.start(), m.end()) for kind, (pattern, group, least) in PATTERNS.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def _named(text: str, at: int) -> str:
    """What kind of word stands before a place, and whether a value is assigned to it there."""
    before = _WORD_BEFORE.search(text, max(0, at - 40), at)
    if not before:
        return "none"
    between = text[before.end(1):at]
    return f"{'secret' if _SECRET_WORDS.search(before[1]) else 'other'} {':' in between or '=' in between}"


def _shape(token: str) -> str:
    """Whether a token is written like a word: small letters, a capital first, or capitals only."""
    small, large = token[1:].islower(), token.isupper()
    return "other" if not token.isalpha() or not (small or large) else "capitals" if large else "capital" if token[0].isupper() else "small"


def strings(text: str) -> Iterator[tuple[list[tuple[int, int]], list[list[str]]]]:
    """The places of each string's tokens, and the features of each token."""
    found = [m.span() for m in _STRING.finditer(text)]
    low = text.lower()
    if any(part in low for part in _PARTS):
        ends = {end for _, end in found}
        found = sorted(found + [m.span(1) for m in _NAMED.finditer(text) if m.end(1) not in ends])
    if not found:
        return
    file = ["file:words" if _SECRET_WORDS.search(text) else "file:no words", f"file:strings{min(3, len(found).bit_length())}"]
    for start, end in found:
        tokens = list(_TOKEN.finditer(text, start, end))
        around = [*file, f"word:{_named(text, start)}", f"before:{text[max(0, start - 1):start]}", f"after:{text[end:end + 1]}",
                  f"tokens:{min(len(tokens), 6)}"]
        goes_on = text[max(0, start - 1):start] not in ("'", '"') and bool(_GOES_ON.match(text, end))
        features = []
        for i, token in enumerate(tokens):
            own, size = token[0], len(token[0])
            digits, upper = sum(c.isdigit() for c in own), sum(c.isupper() for c in own)
            turns = sum(a.isdigit() != b.isdigit() for a, b in zip(own, own[1:]))
            spread = -sum(n / size * math.log2(n / size) for n in Counter(own).values())
            features.append([*around, f"size:{size.bit_length()}", f"digits:{4 * digits // size}", f"upper:{4 * upper // size}",
                             f"shape:{_shape(own)} {goes_on}", f"turns:{turns.bit_length()}", f"spread:{int(spread)}", f"place:{min(i, 2)}",
                             f"name:{_named(text, token.start())}", f"long:{size >= 8}", f"hex:{set(own.lower()) <= set('0123456789abcdef')}",
                             f"sign:{text[token.start() - 1:token.start()] if i else ''}"])
        yield [t.span() for t in tokens], features


def known_tags(places: list[tuple[int, int]], spans: list[tuple[str, int, int]]) -> list[int]:
    """Tags that mark the tokens lying in a pattern's match."""
    tags: list[int] = []
    for start, end in places:
        secret = any(a <= start and end <= b for _, a, b in spans)
        tags.append(OUTSIDE if not secret else INSIDE if tags and tags[-1] != OUTSIDE else BEGIN)
    return tags


class SecretTagger:
    """Weights of a linear-chain conditional random field over token tags."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        # row: tag before (the last row: none); nothing is inside that didn't begin
        self.steps = np.zeros((4, 3))
        self.steps[[OUTSIDE, 3], INSIDE] = -1e9

    def scores(self, features: list[list[str]]) -> np.ndarray:
        """Score of each tag for each token, by its features alone."""
        none = np.zeros(3)
        return np.array([np.sum([self.weights.get(f, none) for f in own], axis=0) for own in features])

    def learn(self, examples: list[tuple[list[list[str]], list[int]]], passes: int = 8, rate: float = 0.3) -> SecretTagger:
        """Raise the likelihood of the examples' tags by stochastic gradients, each weight at its own pace."""
        pace: dict[str, np.ndarray] = {}
        step_pace = np.full_like(self.steps, 1e-2)
        order = np.random.default_rng(5)
        for _ in range(passes):
            for n in order.permutation(len(examples)):
                features, tags = examples[n]
                single, pairs = self._chances(self.scores(features))
                for own, chance, tag in zip(features, single, tags):
                    slope = -chance
                    slope[tag] += 1
                    for f in own:
                        seen = pace.setdefault(f, np.full(3, 1e-2))
                        seen += slope**2
                        self.weights[f] = self.weights.get(f, 0) + rate * slope / np.sqrt(seen)
                slope = -pairs
                np.add.at(slope, ([3, *tags[:-1]], tags), 1)
                step_pace += slope**2
                self.steps += rate * slope / np.sqrt(step_pace)
        return self

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each tag at each token, and expected number of each step (forward-backward)."""
        size = len(scores)
        ahead, behind = np.zeros((size, 3)), np.zeros((size, 3))
        ahead[0] = self.steps[3] + scores[0]
        for i in range(1, size):
            ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + self.steps[:3], axis=0) + scores[i]
        for i in range(size - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.steps[:3] + scores[i + 1] + behind[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        single = np.exp(ahead + behind - total)
        pairs = np.zeros_like(self.steps)
        pairs[3] = single[0]
        for i in range(1, size):
            pairs[:3] += np.exp(ahead[i - 1][:, None] + self.steps[:3] + scores[i] + behind[i] - total)
        return single, pairs

    def tag(self, features: list[list[str]]) -> list[int]:
        """The most likely tags (Viterbi)."""
        scores = self.scores(features)
        best, back = self.steps[3] + scores[0], []
        for own in scores[1:]:
            options = best[:, None] + self.steps[:3]
            back.append(options.argmax(0))
            best = options.max(0) + own
        tags = [int(best.argmax())]
        for came in reversed(back):
            tags.append(int(came[tags[-1]]))
        return tags[::-1]


def find_secrets(text: str, tagger: SecretTagger | None) -> list[tuple[str, int, int]]:
    """All spans of a text by start, then kind; a tagged span never overlaps one that a pattern found."""
    spans = pattern_spans(text)
    added = []
    for places, features in strings(text) if tagger else ():
        tags = tagger.tag(features)
        for i, tag in enumerate(tags):
            if tag == BEGIN:
                last = i
                while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                    last += 1
                start, end = places[i][0], places[last][1]
                if not any(start < b and a < end for _, a, b in spans):
                    added.append((TAGGED, start, end))
    return sorted(spans + added, key=lambda s: (s[1], KINDS.index(s[0])))


def labelled_strings(text: str) -> list[tuple[list[list[str]], list[int]]]:
    """Features and tags of each string of a text, by the patterns' matches.

    A string that no pattern matches but that is assigned to the name of a secret
    may well be one, so it is left out.
    """
    spans = pattern_spans(text)
    found = [(features, known_tags(places, spans)) for places, features in strings(text)]
    return [(features, tags) for features, tags in found if BEGIN in tags or not any("name:secret True" in own for own in features)]


def made_lines() -> Iterator[tuple[list[list[str]], list[int]]]:
    """Features and tags of strings in made-up lines: values assigned to names of secrets, and others near such names."""
    draw = random.Random(11)
    letters, plain = string.ascii_letters + string.digits, string.ascii_lowercase
    value = lambda signs, least, most: "".join(draw.choice(signs) for _ in range(draw.randint(least, most)))
    for _ in range(MADE_LINES):
        name = draw.choice(("pwd", "auth", "credential", "credentials", "passphrase", "passcode", "private_key", "key", "bearer", "db_pwd"))
        own = value(draw.choice((letters, string.ascii_letters, plain + string.digits)), 7, 23) + draw.choice(string.digits + "QXZ")
        quote, tail = draw.choice(("", "", '"', "'")), draw.choice(("", *(sign + value(plain, 2, 9) for sign in " \n,;")))
        if draw.random() < 0.3:  # a word may be a password, too, if it stands in quotes or alone
            own = draw.choice((str, str.capitalize))(value(plain, 8, 14))
            quote, tail = draw.choice((("", ""), ("'", tail), ('"', tail)))
        head = f"{draw.choice(('', value(plain, 2, 9) + ' '))}{name}"
        text = f"{head}{draw.choice((': ', ':', ' = ', '='))}{quote}{own}{quote}{tail}"
        start = len(head) - len(name)
        span = [("", start, text.index(own, len(head)) + len(own))]
        yield from ((features, known_tags(places, span)) for places, features in strings(text))
        words = [draw.choice((str, str, str.capitalize, str.upper))(value(plain, 3, 14)) for _ in range(draw.randint(1, 4))] + [value(plain, 8, 14)]
        draw.shuffle(words)
        prose = f"{head}{draw.choice((': ', ': ', ' = ', ' - '))}{draw.choice((' ', ' ', '-')).join(words)}{tail}"
        yield from ((features, [OUTSIDE] * len(places)) for places, features in strings(prose))
        other = draw.choice((value(plain, 8, 14), f"{value(plain, 3, 8)}-{value(string.digits, 2, 6)}", value(string.digits, 8, 12)))
        text = draw.choice((f"{head} {other}{tail}", f"{value(plain, 3, 9)}: {other} {name}", f"{name}. {value(plain, 2, 9)} = {other}{tail}"))
        yield from ((features, [OUTSIDE] * len(places)) for places, features in strings(text))


def _two_parts(rows: DataFrame, order: str, size: int) -> DataFrame:
    """The first ``size`` rows by ``order``, of which up to one in ``SECRET_PART`` is ``secret``."""
    part = lambda secret, n: rows.where(F.col("secret") == secret).orderBy(order).limit(n)
    return part(True, size // SECRET_PART).union(part(False, size - size // SECRET_PART))


def learn_secrets(documents: DataFrame, text: str = "text") -> SecretTagger:
    """A tagger learned from ``SAMPLE_TEXTS`` texts and from made-up lines, which are all it has if no text holds a string.

    Of the texts with such a string and of those without, the ones with the
    smallest hashes are taken.
    """
    rows = documents.select(F.col(text).alias("text")).where("text is not null").withColumn("hash", F.xxhash64("text"))

    def secret(texts: pa.Array) -> pa.Array:
        return pa.array([bool(pattern_spans(value)) and any(BEGIN in tags for _, tags in labelled_strings(value))
                         for value in texts.to_pylist()], pa.bool_())

    marked = rows.select("hash", arrow_udf(secret, "boolean").asNondeterministic()("text").alias("secret"))
    chosen = _two_parts(cut_lineage(marked.distinct()), "hash", SAMPLE_TEXTS).select("hash")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch["text"].to_pylist():
                if found := labelled_strings(value):
                    yield pa.record_batch([pa.array([f for f, _ in found]), pa.array([t for _, t in found]),
                                           pa.array([BEGIN in t for _, t in found])], ["features", "tags", "secret"])

    found = cut_lineage(rows.join(F.broadcast(chosen), "hash").dropDuplicates(["hash"]).select("text")
                        .mapInArrow(examples, "features array<array<string>>, tags array<long>, secret boolean")
                        .withColumn("order", F.xxhash64("features", "tags")))
    found = _two_parts(found, "order", SAMPLE_STRINGS).collect()
    return SecretTagger().learn([*((row["features"], row["tags"]) for row in found), *made_lines()])


def scan_secrets(documents: DataFrame, tagger: SecretTagger | None, text: str = "text") -> DataFrame:
    """``documents`` with a column ``secrets``: an array of structs ``kind, start, end`` (code points, end exclusive).

    A null or empty text has none. Without a tagger only patterns are used. A
    column ``secrets`` of the input is replaced; all others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def scan(batch: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(value.as_py() or "", shared.value)]
                         for value in batch], pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return documents.withColumn("secrets", arrow_udf(scan, "array<struct<kind: string, start: bigint, end: bigint>>")
                                .asNondeterministic()(F.col(text)))


def mask_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Scanned ``documents`` with every span in ``secrets`` replaced by ``mask``; overlapping spans become one."""
    state = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def cut(acc, span):
        kept = F.when(span["start"] > acc["at"], F.concat(
            F.substring(text, (acc["at"] + 1).cast("int"), (span["start"] - acc["at"]).cast("int")), F.lit(mask)))
        first = F.when((span["start"] == 0) & (acc["at"] == 0), F.lit(mask)).otherwise(F.lit(""))
        return F.struct(F.concat(acc["done"], F.coalesce(kept, first)).alias("done"),
                        F.greatest(acc["at"], span["end"]).alias("at"))

    masked = F.aggregate("secrets", state, cut, lambda acc: F.concat(acc["done"], F.substring(
        text, (acc["at"] + 1).cast("int"), F.length(text))))
    return documents.withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(F.col(text)))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a checksum of the patterns' spans, and all spans."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = scan_secrets(documents, learn_secrets(documents)).select("doc_id", "secrets")
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS),
                        F.sha2(named(F.filter("secrets", lambda s: s["kind"] != TAGGED)), 256).alias("base_sha256"),
                        named(F.col("secrets")).alias("spans"))
