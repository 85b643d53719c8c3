"""The best few segmentations of a text into pieces, and back.

Over the lattice of pieces of a word, a forward Viterbi pass gives the best score
of every prefix. These scores are an exact forecast for an A* search that starts
at the word's end and goes backward: it completes segmentations in order of
score. Words don't share pieces, so the best segmentations of a text differ from
the very best in the few words where an alternative costs least; only those are
searched, and their alternatives are combined.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from hitcast.llm.pieces import Pieces, parts, read_pieces, vocabulary_bytes
from hitcast.session import table_path

#: Segmentations returned of each text.
BEST = 3
#: Different words a worker remembers (some 130 MB), and documents looked at together.
MOST_WORDS, TOGETHER = 400_000, 256


class Lattice:
    """All pieces of one word: ``edges[end]`` lists ``(start, score, piece or None)`` and ``ahead`` the best prefix scores."""

    def __init__(self, word: str, pieces: Pieces):
        self.word, self.pieces = word, pieces
        self.edges: list[list[tuple[int, float, str | None]]] = [[]]
        self.ahead, self.back = [0.0], [0]
        score_of, longest = pieces.score.get, pieces.longest
        for end in range(1, len(word) + 1):
            own = [(start, score, piece) for start in range(max(0, end - longest), end)
                   if (score := score_of(piece := word[start:end])) is not None]
            if not own or own[-1][0] != end - 1:
                own.append((end - 1, pieces.unknown, None))
            scores = [self.ahead[start] + score for start, score, _ in own]
            top = max(scores)
            self.edges.append(own)
            self.ahead.append(top)
            self.back.append(scores.index(top))

    def numbers(self, steps) -> bytes:
        """Little-endian 32-bit ids of pieces ``(end, piece or None)``; characters without a piece in bytes."""
        out = []
        for end, piece in steps:
            out += [self.pieces.number[piece]] if piece else [self.pieces.byte[b] for b in self.word[end - 1].encode()]
        return np.array(out, "<u4").tobytes()

    def search(self, most: int) -> list[tuple[float, bytes]]:
        """The ``most`` best segmentations, best first, by A* from the end of the word."""
        found, order = [], 0
        waiting = [(-self.ahead[-1], 0, 0.0, len(self.word), None)]
        while waiting and len(found) < most:
            total, _, behind, end, steps = heappop(waiting)
            if not end:
                path = []
                while steps:
                    path.append(steps[0])
                    steps = steps[1]
                found.append((-total, self.numbers(path)))
                continue
            first = self.back[end]
            for i, (start, score, piece) in enumerate(self.edges[end]):
                order += 1
                # of equal totals the pieces of the best segmentation go first
                heappush(waiting, (-(behind + score + self.ahead[start]), -order if i == first else order,
                                   behind + score, start, ((end, piece), steps)))
        return found


def best_segmentations(words: Iterable[str], pieces: Pieces) -> Iterator[tuple[str, tuple[bytes, float, float]]]:
    """Each word with the ids and score of its best segmentation, and how much the second best scores below it.

    Words are taken in order, so that each starts from the prefix it shares with
    the one before. Of equal scores the longest last piece wins. The gap is
    infinite if there is no other segmentation.
    """
    longest, unknown, none = pieces.longest, pieces.unknown, float("-inf")
    known = {piece: (score, pieces.number[piece].to_bytes(4, "little")) for piece, score in pieces.score.items()}.get
    best, second, ids, last = [0.0], [none], [b""], ""
    for word in sorted(words):
        shared = len(os.path.commonprefix((last, word)))
        del best[shared + 1:], second[shared + 1:], ids[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top = other = none
            coded = b""
            for start in range(max(0, end - longest), end):
                if found := known(word[start:end]):
                    score = best[start] + found[0]
                    if score > top:
                        top, other, coded = score, max(top, second[start] + found[0]), ids[start] + found[1]
                    else:
                        other = max(other, score)
                    other = max(other, second[start] + found[0])
            if not known(word[end - 1]):
                score = best[end - 1] + unknown
                if score > top:
                    top, other = score, max(top, second[end - 1] + unknown)
                    coded = ids[end - 1] + np.array([pieces.byte[b] for b in word[end - 1].encode()], "<u4").tobytes()
                else:
                    other = max(other, score)
            best.append(top)
            second.append(other)
            ids.append(coded)
        last = word
        yield word, (ids[-1], best[-1], best[-1] - second[-1])


class Segmenter:
    """Segments texts, looking at each different word once."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.search = lru_cache(maxsize=20_000)(lambda word, most: Lattice(word, pieces).search(most))

    def segment(self, texts: list[str], most: int) -> list[list[tuple[float, bytes]]]:
        """The ``most`` best segmentations of each whole text as ``(score, ids)``, best first; fewer if there are no more."""
        split = [parts(text) for text in texts]
        if len(self.known) > MOST_WORDS:
            self.known = {}
        self.known.update(best_segmentations({w for words in split for w in words if w not in self.known}, self.pieces))
        return [self._combine(words, most) for words in split]

    def _combine(self, words: list[str], most: int) -> list[tuple[float, bytes]]:
        if not words:
            return [(0.0, b"")]
        ids, scores, gaps = zip(*map(self.known.__getitem__, words))
        combined = [(0.0, {})]
        # an alternative in any other word would come after one in each of these
        for i in nsmallest(most - 1, range(len(words)), key=gaps.__getitem__) if most > 1 else ():
            if gaps[i] < float("inf"):
                options = self.search(words[i], most)
                combined = sorted(((loss + options[0][0] - score, changed if k == 0 else changed | {i: other})
                                   for loss, changed in combined for k, (score, other) in enumerate(options)),
                                  key=lambda x: x[0])[:most]
        best = sum(scores)
        out = []
        for loss, changed in combined:
            own = list(ids)
            for i, other in changed.items():
                own[i] = other
            out.append((best - loss, b"".join(own)))
        return out


@lru_cache(maxsize=1)
def shared_segmenter(vocabulary: bytes) -> Segmenter:
    """One segmenter for all tasks that a worker process runs, so that later ones find most words known."""
    return Segmenter(read_pieces(vocabulary))


def decode_ids(ids: bytes, pieces: Pieces) -> str:
    """The text that ``ids`` were made from."""
    return b"".join(map(pieces.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")[1:]


def segment_texts(documents: DataFrame, vocabulary: str, text: str = "text", most: int = BEST) -> DataFrame:
    """``documents`` with a column ``segmentations``: an array of structs ``score, ids``, best first.

    ``vocabulary`` is a SentencePiece model file; ``ids`` are little-endian
    unsigned 32-bit numbers. A second column, ``same_text``, says whether the
    best ids decode to the text. An empty text has one empty segmentation; for a
    null text both columns are null. Columns of these names in the input are
    replaced; others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))
    kind = pa.struct([("found", pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.binary())]))), ("same_text", pa.bool_())])

    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = shared_segmenter(shared.value)
        for batch in batches:
            rows = []
            for start in range(0, len(batch), TOGETHER):
                texts = batch.slice(start, TOGETHER).to_pylist()
                found = segmenter.segment([t or "" for t in texts], most)
                rows.append(pa.array([None if t is None else {
                    "found": [{"score": s, "ids": i} for s, i in own],
                    "same_text": decode_ids(own[0][1], segmenter.pieces) == t} for t, own in zip(texts, found)], kind))
            yield pa.concat_arrays(rows) if rows else pa.array([], kind)

    segment.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    both = arrow_udf(segment, "struct<found: array<struct<score: double, ids: binary>>, same_text: boolean>")
    return documents.withColumn("segmentations", both.asNondeterministic()(F.col(text))).withColumns(
        {"same_text": F.col("segmentations.same_text"), "segmentations": F.col("segmentations.found")})


def decode_texts(rows: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """``rows`` with a column ``decoded``: the text that the column ``ids`` was made from (null: null)."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def decode(batch: pa.Array) -> pa.Array:
        pieces = shared_segmenter(shared.value).pieces
        return pa.array([x if x is None else decode_ids(x, pieces) for x in batch.to_pylist()], pa.string())

    return rows.withColumn("decoded", arrow_udf(decode, "string")(F.col(ids)))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of every document: pieces and checksum of the best segmentation, the best scores, and whether decoding gives the text back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    ids = F.get("segmentations", F.lit(0))["ids"]
    return segment_texts(documents, vocabulary).select(
        "doc_id", (F.length(ids) / 4).cast("long").alias("n_pieces"), F.crc32(ids).alias("ids_crc32"),
        F.col("segmentations.score").alias("scores"), "same_text")
