"""Phrases whose words stand together more often than their parts suggest.

Phrases are mined set by set. The occurrences of all frequent phrases of one
length form a relation (text, position, phrase) that is kept sorted by text and
position. A phrase one word longer stands wherever two frequent phrases start at
neighbouring positions, so merging the relation with itself, shifted by one, takes
a single pass over sorted rows. The merged rows are counted by group, and only
those of frequent groups make up the next relation. Partitioning and order carry
over from one relation to the next, so texts are shuffled once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import arrow_udf

from hitcast.llm.groups import broadcast_if_small, cut_lineage
from hitcast.session import table_path

#: Characters that end a piece of text; phrases never reach across them. In a list
#: of words each stands as a byte that no UTF-8 text holds.
BREAKS, BREAK = b".,;:!?\n\v\f\r", b"\xff"
_PLAIN = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
#: Parts in which each language's candidates are ranked before the final ranking.
PARTS = 64


def _tokens(text: bytes) -> list[bytes]:
    """Words of a text in order, A-Z lower-cased, and its breaks."""
    return text.lower().translate(_PLAIN).replace(BREAK, b" \xff ").split()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, a``: the words of each batch, counted by language."""
    for batch in batches:
        counts = defaultdict(Counter)
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            counts[language].update(_tokens(text.as_py() or b""))
        for language, words in counts.items():
            del words[BREAK]
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(words), pa.string()), pa.array(list(words), pa.binary()),
                                              pa.array(list(words.values()), pa.int64())], ["lang", "phrase", "a"])


def _word_lines(texts: pa.Array) -> pa.Array:
    """The words of each text with one space between them, breaks being line feeds."""
    return pa.array([b" ".join(_tokens(text.as_py() or b"")).replace(BREAK, b"\n") for text in texts], pa.binary())


def frequent_phrases(documents: DataFrame, text: str = "text", language: str = "lang", least: int = 100,
                     longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more in its language.

    The first table has columns ``lang, phrase, size, a``: the words joined by
    spaces, their number, and the occurrences, overlapping ones included. The
    second has the number ``n`` of all words per language. A null language is
    ``und``; null and blank texts have no words; equal rows count each.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(language, F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    counted = (texts.mapInArrow(_word_counts, "lang string, phrase binary, a long")
               .groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
               .withColumn("phrase", F.col("phrase").cast("string")).persist(StorageLevel.DISK_ONLY))
    totals = cut_lineage(counted.groupBy("lang").agg(F.sum("a").alias("n")))
    number = F.monotonically_increasing_id()
    frequent = cut_lineage(counted.where(F.col("a") >= least).select(number.alias("id"), "lang", "phrase", "a"))
    counted.unpersist()

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (texts.select("lang", arrow_udf(_word_lines, "binary")("text").cast("string").alias("words")).withColumn("row", number).repartition(partitions, "row")
              .select("row", "lang", F.posexplode(F.split("words", " ")).alias("at", "phrase")).where("phrase not in ('', '\n')"))
    relation = (placed.join(broadcast_if_small(frequent.select("id", "lang", "phrase")), ["lang", "phrase"])
                .select("row", "at", "id").repartition(partitions, "row").sortWithinPartitions("row", "at"))
    found, stored, in_order = frequent.select("lang", "phrase", F.lit(1).alias("size"), "a"), [], Window.partitionBy("row").orderBy("at")
    for size in range(2, longest + 1):
        stored.append(relation.persist(StorageLevel.DISK_ONLY))
        pairs = (relation.select("*", F.lead("at").over(in_order).alias("next_at"), F.lead("id").over(in_order).alias("next"))
                 .where("next_at = at + 1").select("row", "at", "id", "next"))
        groups = pairs.groupBy("id", "next").agg(F.count("*").alias("a")).where(F.col("a") >= least)
        ends = frequent.select(F.col("id").alias("next"), F.substring_index("phrase", " ", -1).alias("end"))
        longer = cut_lineage(groups.join(frequent.drop("a"), "id").join(ends, "next").select(
            number.alias("longer"), "id", "next", "lang", F.concat_ws(" ", "phrase", "end").alias("phrase"), "a"))
        found = found.union(longer.select("lang", "phrase", F.lit(size), "a"))
        relation = (pairs.join(broadcast_if_small(longer.select("id", "next", "longer")), ["id", "next"])
                    .select("row", "at", F.col("longer").alias("id")))
        frequent = longer.select(F.col("longer").alias("id"), "lang", "phrase", "a")
        for older in stored[:-1]:
            older.unpersist()
    stored[-1].unpersist()
    return found, totals


def collocations(documents: DataFrame, text: str = "text", language: str = "lang", least: int = 100, longest: int = 5,
                 best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two words or more that occurs ``a`` times is scored at its weakest
    cut, into parts that occur ``l`` and ``r`` times, as floor(1000 * a * n / (l * r)),
    ``n`` being all words of the language; of equally weak cuts the first counts. A
    phrase that always stands inside one longer phrase is left out. Ties in score
    are ranked by ``a``, then by the phrase's UTF-8 bytes. Texts are taken as by
    :func:`frequent_phrases`; an empty table gives an empty result.
    """
    found, totals = frequent_phrases(documents, text, language, least, longest)
    words = F.split("phrase", " ")
    inside = found.where("size > 2").select("lang", "a", F.explode(F.array(
        F.concat_ws(" ", F.slice(words, 1, F.col("size") - 1)), F.concat_ws(" ", F.slice(words, 2, F.col("size") - 1)))).alias("phrase"))
    covered = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = (found.where("size > 1").join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")
           .select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"), words.alias("w")))
    parts = own.select("lang", "phrase", "a", "cut", F.concat_ws(" ", F.slice("w", 1, F.col("cut"))).alias("left"),
                       F.concat_ws(" ", F.slice("w", F.col("cut") + 1, F.size("w"))).alias("right"))
    count_of = found.select("lang", "phrase", "a")
    cuts = (parts.join(count_of.toDF("lang", "left", "l"), ["lang", "left"]).join(count_of.toDF("lang", "right", "r"), ["lang", "right"])
            .join(F.broadcast(totals), "lang"))
    exact = {c: F.col(c).cast("decimal(38,0)") for c in "alrn"}
    cuts = cuts.withColumn("top", 1000 * exact["a"] * exact["n"]).withColumn("bottom", exact["l"] * exact["r"])
    scored = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("top div bottom").alias("score"), "cut", "l", "r")).alias("weakest"))
              .select("lang", "phrase", "a", "n", "weakest.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    leaders = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language over all documents."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")))
