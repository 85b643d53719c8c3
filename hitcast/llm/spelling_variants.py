"""Spelling variants: words one edit apart, each led to the commonest form.

Two words are one edit apart when their common prefix and common suffix together
reach the longer word's length minus one. One of the two then covers half of the
longer word, so words are gathered under their first half and under their last
half, for either length the longer word may have. Within such a gathering, words
are padded code-point matrices, and blocks of them are compared densely; a
gathering too large for one task is spread over tasks by pairs of parts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hitcast.llm.groups import comparison_tasks, cut_lineage, sides
from hitcast.session import table_path

#: Runs of A-Z, a-z and the letters U+00C0 to U+00FF in UTF-8, after lower-casing A-Z.
RUN = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
#: Letters of the words compared in one task, about.
TASK_LETTERS = 200_000
#: Word pairs compared at once.
TILE = 1 << 20


def _counter(one_in: int | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for row_id, text in zip(batch.column(0), batch.column(1)):
                words = Counter(RUN.findall((text.as_py() or b"").lower()))
                if one_in:
                    start = zlib.crc32(f"{row_id.as_py() or ''}:".encode())
                    for word in [w for w in words if zlib.crc32(w, start) % one_in == 0]:
                        letters, mark = word.decode(), zlib.crc32(word, start)
                        at = mark % len(letters)
                        total[(letters[:at] + letters[at + 1:]).encode()] += words.pop(word)
                total.update(words)
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    return count


def count_words(documents: DataFrame, row_id: str = "doc_id", text: str = "text", one_in: int | None = None) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, A-Z lower-cased, and how often each occurs.

    With ``one_in``, a run loses one letter when that number divides the checksum of
    its document's id and itself, so that a known share of typing errors is counted
    in. A null text has no words. A null id counts as an empty one.
    """
    rows = documents.select(F.col(row_id).cast("string"), F.col(text).cast("binary"))
    counted = rows.mapInArrow(_counter(one_in), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.select(F.col("word").cast("string").alias("word"), "n").where("word != ''")


def _matrix(words: list[bytes], width: int) -> np.ndarray:
    """One row of code points per word, padded with zeros on the right."""
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row of ``left`` with every row of ``right``."""
    same = np.ones((len(left), len(right)), bool)
    total = np.zeros(same.shape, np.int16 if left.shape[1] < 2**15 else np.int64)
    for column in range(left.shape[1]):
        same &= left[:, column, None] == right[None, :, column]
        if not same.any():
            break
        total += same
    return total


def _near_words(task: pd.DataFrame) -> pd.DataFrame:
    """Per word of a task and tile, how many near words it has there, and the commonest of them."""
    words, counts = [w.encode("latin-1") for w in task["word"]], task["n"].to_numpy()
    lengths = np.array([len(w) for w in words])
    # commonest first, then in code-point order; padding keeps that order in bytes
    rank = np.empty(len(task), np.int64)
    rank[sorted(range(len(task)), key=lambda i: (-counts[i], words[i]))] = np.arange(len(task))
    found, gathering = [], pd.factorize(task["gathering"])[0]
    for left, right in sides(gathering, task["part"].to_numpy(), task["low"][0], task["high"][0]):
        longer, by_suffix = int(task["longer"][left[0]]), bool(task["by_suffix"][left[0]])
        forward = [_matrix([words[i] for i in side], longer) for side in (left, right)]
        backward = [_matrix([words[i][::-1] for i in side], longer) for side in (left, right)]
        step = max(1, TILE // len(right))
        for start in range(0, len(left), step):
            rows = slice(start, start + step)
            prefix = _common(forward[0][rows], forward[1])
            near = prefix + _common(backward[0][rows], backward[1]) >= longer - 1
            near &= np.maximum(lengths[left[rows], None], lengths[right]) == longer
            near &= left[rows, None] != right
            if by_suffix:  # pairs that share the first half, too, are counted there
                near &= prefix < longer // 2
            for mine, others, links in ((left[rows], right, near),) + (((right, left[rows], near.T),) if left is not right else ()):
                hit = np.flatnonzero(links.any(1))
                if len(hit):
                    best = np.where(links[hit], rank[others], len(task)).argmin(1)
                    found.append((mine[hit], links[hit].sum(1), others[best]))
    mine, near, best = (np.concatenate(part) if found else np.empty(0, np.int64) for part in (zip(*found) if found else ((),) * 3))
    names = task["word"].to_numpy(object)
    return pd.DataFrame({"word": names[mine], "n_near": near.astype(np.int64), "form": names[best], "form_n": counts[best]})


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (distinct ``word`` of Latin-1 letters, and ``n``).

    ``n_near`` counts the words that differ by one inserted, deleted or replaced
    letter. ``form`` is the commonest of them (ties: the first in code-point order)
    if it is at least ``ratio`` times as common as the word, else null, as is its
    count ``form_n``. ``root`` is where following forms ends: the word itself if it
    has none. An empty table gives an empty result.
    """
    words = cut_lineage(words.select("word", "n"))
    size = F.length("word")
    halves = F.explode(F.array(*[F.struct((size + more).alias("longer"), F.lit(by_suffix).alias("by_suffix"))
                                 for more in (0, 1) for by_suffix in (False, True)]))
    gathered = words.select("word", "n", halves.alias("h")).select("word", "n", "h.*")
    half = F.floor(F.col("longer") / 2).cast("int")
    key = F.when(F.col("by_suffix"), F.expr("right(word, longer div 2)")).otherwise(F.substring("word", F.lit(1), half))
    gathered = gathered.withColumn("gathering", F.concat_ws(" ", "longer", "by_suffix", key)).withColumn("letters", size)
    # a gathering without words of the full length holds no pair for it
    met = gathered.groupBy("gathering").agg(F.count("*").alias("size"), F.max(F.length("word") == F.col("longer")).alias("full"))
    gathered = gathered.join(met.where("size > 1 and full").select("gathering"), "gathering")
    near = (comparison_tasks(gathered, "gathering", "word", "letters", TASK_LETTERS).groupBy("unit", "low", "high")
            .applyInPandas(_near_words, "word string, n_near long, form string, form_n long"))
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    formed = (words.join(best, "word", "left")
              .withColumn("led", F.coalesce(-F.col("best.less") >= ratio * F.col("n"), F.lit(False)))
              .select("word", F.when(F.col("led"), F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      F.when(F.col("led"), -F.col("best.less")).alias("form_n")))
    formed = cut_lineage(formed)
    return formed.join(_roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "form", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """``word, root`` of the words whose form has a form itself. Each step doubles how far a word looks."""
    jumps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    ahead = jumps.toDF("root", "further")
    moved = cut_lineage(jumps.join(ahead, "root").select("word", F.col("further").alias("root")))
    while not (steps := moved.join(ahead, "root")).isEmpty():
        moved = cut_lineage(moved.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return moved


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms of all words of six letters or more that occur five times or more in all documents."""
    words = count_words(spark.read.parquet(table_path(tables_dir, "documents")), one_in=199)
    return spelling_forms(words.where((F.length("word") >= 6) & (F.col("n") >= 5)))
