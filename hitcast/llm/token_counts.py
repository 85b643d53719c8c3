"""Token counts of documents under a unigram model, without encoding any word twice.

The different words of a batch are put in order, which walks their trie from
branch to branch: a word shares the best scores of the prefix it has in common
with the one before, and only its new characters are worked out. The number of
tokens at the end of each word is stored, and a document's count is the sum over
its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from hitcast.llm.pieces import Pieces, parts, read_pieces, vocabulary_bytes
from hitcast.session import table_path

#: Different words a worker remembers (some 150 MB), and documents looked at together.
MOST_WORDS, TOGETHER = 1_000_000, 512


def trie_counts(words: Iterable[str], pieces: Pieces) -> Iterator[tuple[str, int]]:
    """Each word with the number of tokens of its best segmentation; of equal scores the longest last piece wins."""
    score_of, longest, unknown = pieces.score.get, pieces.longest, pieces.unknown
    best, tokens, last = [0.0], [0], ""
    for word in sorted(words):
        shared = len(os.path.commonprefix((last, word)))
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, count = best[end - 1] + unknown, 0
            for start in range(max(0, end - longest), end):
                score = score_of(word[start:end])
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(count or tokens[end - 1] + len(word[end - 1].encode()))
        last = word
        yield word, tokens[-1]


@lru_cache(maxsize=1)
def known_counts(vocabulary: bytes) -> tuple[Pieces, dict[str, int]]:
    """Pieces and the counts worked out so far, kept for all tasks that a worker process runs."""
    return read_pieces(vocabulary), {}


def count_tokens(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``documents`` with a column ``tokens``: a struct of ``n_words, n_tokens``.

    ``vocabulary`` is a SentencePiece model file. Null and empty texts have none
    of either. A column ``tokens`` of the input is replaced; all others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, known = known_counts(shared.value)
        for batch in batches:
            words, tokens = [], []
            for start in range(0, len(batch), TOGETHER):
                split = [parts(text or "") for text in batch.slice(start, TOGETHER).to_pylist()]
                if len(known) > MOST_WORDS:
                    known.clear()
                known.update(trie_counts({word for text in split for word in text if word not in known}, pieces))
                words += map(len, split)
                tokens += [sum(map(known.__getitem__, text)) for text in split]
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["n_words", "n_tokens"])

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return documents.withColumn("tokens", arrow_udf(count, "struct<n_words: bigint, n_tokens: bigint>")(F.col(text)))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words (with line ends) and tokens of every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return (count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
            .select("doc_id", "tokens.*"))
