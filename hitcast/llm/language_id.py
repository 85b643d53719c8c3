"""Language identification by prediction by partial matching.

Each language is a tree of byte contexts with counts, frozen after training. A
byte is coded in the longest context that the tree knows; if it never followed
that context, an escape is coded and the next shorter context is tried. The
language whose tree gives a text the shortest code is predicted.

The trees hold up to four bytes of context. Since they are frozen, the code
length of a byte after its context never changes: it is worked out once for
every five-byte string of the training texts, for all languages side by side,
and coding a text is a lookup per byte.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import arrow_udf

from hitcast.session import table_path

#: Bytes of context.
ORDER = 4
#: Different texts learned from per language; with their length this bounds the trees.
TEXTS_PER_LANGUAGE = 400
#: Bytes coded at once.
SLICE = 1 << 19
UNKNOWN = "und"
#: A text may cost so many times the bits per byte of a typical text in its language, and so many bits besides.
WIDTH, FREE_BITS = 2.2, 128

_FOLD = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def folded(text: str | None) -> bytes:
    """Lower-case text with one space for each run of ASCII that isn't letters; empty if it has no letters."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode().translate(_FOLD).split())


def strings(data: bytes) -> np.ndarray:
    """For each byte after the first ``ORDER``, it and its context as one number, latest byte lowest."""
    codes = np.frombuffer(data, np.uint8).astype(np.int64)
    out = codes[ORDER:].copy()
    for back in range(1, ORDER + 1):
        out |= codes[ORDER - back:len(codes) - back] << (8 * back)
    return out


class LanguageTrees:
    """Frozen context trees of several languages, as tables of code lengths in bits."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has columns ``lang, string, n``: how often each string of ``ORDER + 1`` bytes occurs."""
        self.languages = sorted(counts["lang"].unique())
        column = counts["lang"].map({lang: i for i, lang in enumerate(self.languages)}).to_numpy()
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self._index: dict = {}
        for order in range(ORDER + 1):
            keys, row = np.unique(counts["string"].to_numpy() & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(keys), len(self.languages)))
            np.add.at(seen, (row, column), counts["n"].to_numpy())
            contexts, parent = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.languages)))
            np.add.at(total, parent, seen)
            np.add.at(kinds, parent, seen > 0)
            # a context that a language doesn't know costs nothing to leave
            escape = np.where(kinds > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0)
            shorter = self._bits(keys, order - 1)
            bits = np.where(seen > 0, np.log2(np.maximum(total + kinds, 1)[parent] / np.maximum(seen, 1)), escape[parent] + shorter)
            self.tables.append((keys, bits.astype(np.float32), contexts, escape.astype(np.float32)))

    def __getstate__(self):
        return self.__dict__ | {"_index": {}}

    def _find(self, order: int, which: int, keys: np.ndarray) -> np.ndarray:
        if (order, which) not in self._index:
            self._index[order, which] = pd.Index(self.tables[order][which])
        return self._index[order, which].get_indexer(keys)

    def _bits(self, found: np.ndarray, order: int) -> np.ndarray:
        if order < 0:
            return np.full((len(found), len(self.languages)), 8, np.float32)
        keys = found & ((1 << 8 * (order + 1)) - 1)
        row = self._find(order, 0, keys)
        out = self.tables[order][1][row]
        if len(new := np.flatnonzero(row < 0)):
            context = self._find(order, 2, keys[new] >> 8)
            out[new] = self.tables[order][3][context] * (context >= 0)[:, None] + self._bits(found[new], order - 1)
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's tree needs for each whole (folded) text."""
        out = np.zeros((len(texts), len(self.languages)))
        waiting: list[tuple[int, bytes]] = []
        size = 0
        for i, text in enumerate(texts):
            for start in range(0, len(text), SLICE):
                part = text[max(0, start - ORDER):start + SLICE]
                waiting.append((i, part if start else b" " * ORDER + part))
                size += len(part)
                if size >= SLICE:
                    self._add(waiting, out)
                    waiting, size = [], 0
        self._add(waiting, out)
        return out

    def _add(self, parts: list[tuple[int, bytes]], out: np.ndarray) -> None:
        if not parts:
            return
        bits = self._bits(strings(b"".join(part for _, part in parts)), ORDER)
        # the first bytes of each part are only context
        sizes = np.array([len(part) for _, part in parts])
        ends = np.cumsum(sizes) - ORDER
        total = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)])
        np.add.at(out, [i for i, _ in parts], total[ends] - total[ends - sizes + ORDER])


def ranked_texts(examples: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, text, rank, size``: different texts of each language by rank of their hashes, and how many there are.

    Of a language with more, about twice ``TEXTS_PER_LANGUAGE`` are given. Ranks
    don't depend on row order.
    """
    examples = (examples.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
                .where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text")))
    # hashes are uniform: twice as many texts as needed lie below this share of their range, and only those are ranked
    sizes = examples.groupBy("lang").agg(F.approx_count_distinct("hash").alias("size"))
    share = F.least(F.lit(1.0), 2 * TEXTS_PER_LANGUAGE / F.col("size"))
    few = (examples.join(F.broadcast(sizes), "lang").where(F.col("hash") / 2.0**63 <= 2 * share - 1)
           .dropDuplicates(["lang", "hash"]))
    own = Window.partitionBy("lang")
    return few.select("lang", "text", F.row_number().over(own.orderBy("hash")).alias("rank"), F.count("*").over(own).alias("size"))


def _last_learned(held_out: bool) -> Column:
    """Rank of the last text of a language that is learned from; ``held_out`` leaves a fifth for other uses."""
    return F.least(F.lit(TEXTS_PER_LANGUAGE), F.expr("size - size div 5") if held_out else F.col("size"))


def learn_languages(examples: DataFrame, text: str = "text", lang: str = "lang", held_out: bool = False) -> LanguageTrees | None:
    """Context trees of every language in ``examples``; None if no example has letters and a language.

    Learns from at most ``TEXTS_PER_LANGUAGE`` different texts of each language,
    those with the smallest hashes; with ``held_out``, from four fifths at most,
    so that :func:`byte_limits` finds texts that the trees don't know.
    """
    sample = ranked_texts(examples, text, lang).where(F.col("rank") <= _last_learned(held_out))

    def count(batches):
        for batch in batches:
            for label, value in zip(batch["lang"], batch["text"]):
                if data := folded(value.as_py()):
                    found, n = np.unique(strings(b" " * ORDER + data), return_counts=True)
                    yield pa.record_batch([pa.array([label.as_py()] * len(found)), pa.array(found), pa.array(n)],
                                          ["lang", "string", "n"])

    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, string long, n long")
              .groupBy("lang", "string").agg(F.sum("n").alias("n")).toPandas())
    return LanguageTrees(counts) if len(counts) else None


def identify_languages(documents: DataFrame, trees: LanguageTrees | None, text: str = "text") -> DataFrame:
    """``documents`` with a column ``language``: a struct of ``lang_pred, score, bits_per_byte``.

    ``score`` is the probability of the predicted language if all were equally
    likely. A text that is null or has no letters gets ``und``, score 0 and null
    bits, as does every text when nothing was learned; of languages with equal
    code lengths the first by name wins. A column ``language`` of the input is
    replaced; all others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        data = [folded(value.as_py()) for value in texts]
        if model is None:
            names, score, per_byte = [UNKNOWN] * len(data), np.zeros(len(data)), np.full(len(data), np.nan)
        else:
            bits = model.code_lengths(data)
            best = bits.min(1)
            size = np.array([len(d) for d in data])
            names = [model.languages[i] if n else UNKNOWN for i, n in zip(bits.argmin(1), size)]
            score = np.where(size > 0, 1 / np.exp2(np.maximum(best[:, None] - bits, -1000)).sum(1), 0)
            per_byte = np.where(size > 0, best / np.maximum(size, 1), np.nan)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(per_byte, from_pandas=True)],
                                          ["lang_pred", "score", "bits_per_byte"])

    # a filter on the prediction must not run it again
    udf = arrow_udf(predict, "struct<lang_pred: string, score: double, bits_per_byte: double>").asNondeterministic()
    return documents.withColumn("language", udf(F.col(text)))


def byte_limits(examples: DataFrame, trees: LanguageTrees, text: str = "text", lang: str = "lang") -> dict[str, float]:
    """The most bits per byte that a long text of each language may cost, from the examples that ``trees`` left out.

    ``trees`` must come from the same examples, with ``held_out``. A language
    without such texts has no limit. The limit is ``WIDTH`` times the median, of
    the language or of the middle one of all languages, whichever is greater:
    a few texts that are near copies of learned ones would set it too low.
    """
    others = ranked_texts(examples, text, lang).where(F.col("rank") > _last_learned(True)).select("lang", "text")
    typical = {r["lang"]: r["bits"] for r in
               identify_languages(others, trees).where("language.lang_pred = lang").groupBy("lang")
               .agg(F.median("language.bits_per_byte").alias("bits")).collect()}
    middle = np.median(list(typical.values())) if typical else 0
    return {name: WIDTH * float(max(bits, middle)) for name, bits in typical.items()}


def within_limits(limits: dict[str, float], text: str = "text") -> Column:
    """Whether an identified text is cheap enough to be in its predicted language; short ones have more room."""
    if not limits:
        return F.lit(True)
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("language.lang_pred")]
    return F.coalesce(F.col("language.bits_per_byte") <= limit + FREE_BITS / F.octet_length(text), F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out quarter."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = learn_languages(documents.where(~held_out))
    return (identify_languages(documents.select("doc_id", "text"), trees)
            .select("doc_id", held_out.alias("held_out"), "language.*"))
