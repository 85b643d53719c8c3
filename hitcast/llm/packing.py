"""Packing tokenized documents into training sequences of fixed length.

A sequence has three limits: tokens, segments (pieces of documents), and tokens
that bear loss. Filling it is vector bin packing: of the documents waiting, the
one whose needs have the largest dot product with what the sequence has left
goes in; when none fits whole, one is cut to fill it. Documents are tokenized
and packed where they are read, a window of them at a time, so nothing is
shuffled and at most one sequence per task stays short.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from hitcast.session import table_path

#: Different words whose ids a worker remembers (some 300 MB), and documents waiting to be packed.
MOST_WORDS, WINDOW = 1_500_000, 256
#: Latin letters, and a word of them with the signs after it.
_LETTERS = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if chr(c).isalpha()]
_PLAIN_WORD = re.compile(rf"([{''.join(_LETTERS)}]+)([!-/:-@\[-^`{{-~]*)")


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


class WordIds(dict):
    """Little-endian 32-bit token ids by word, found when a word is first looked up.

    Most new words are letters that the tokenizer hands to its model in one piece,
    each letter spelled in a fixed way. They go to the model directly, which takes a
    fraction of the time of a whole encoding.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.spelling = self._letter_spelling()
        self.plain = bool(self.spelling) and not any(_PLAIN_WORD.match(t.content) for t in tokenizer.get_added_tokens_decoder().values())

    def _pieces(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def _letter_spelling(self) -> dict[int, str]:
        """How the model is given each letter; nothing if it depends on the letters around or on their case."""
        spelled = {ord(c): "".join(self._pieces(c)) for c in _LETTERS}
        whole = "".join(_LETTERS)
        same_in_both_cases = all(spelled[ord(c)] == spelled[ord(c.lower())] for c in _LETTERS)
        return spelled if same_in_both_cases and self._pieces(whole) == [whole.translate(spelled)] else {}

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word) if self.plain else None
        if plain is None:
            ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
        else:
            ids = [token.id for token in self.model.tokenize(plain[1].translate(self.spelling))]
        coded = struct.pack(f"<{len(ids)}I", *ids)
        if plain and plain[2]:
            coded += self[plain[2]]
        self[word] = coded
        return coded


class WordEncoder:
    """Token ids of whole texts, encoding each different word once.

    For tokenizers that drop white space and join neither words across it nor
    letters with the signs after them; a text's ids are then those of its words in
    a row. ``end`` closes every text. After ``most_words`` all words are forgotten.
    """

    def __init__(self, definition: str, end: int | None = 1, most_words: int = MOST_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.end = b"" if end is None else np.uint32(end).astype("<u4").tobytes()
        self.most_words = most_words
        self.known = WordIds(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, closed by ``end``."""
        if len(self.known) > self.most_words:
            self.known.clear()
        return [b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" "))) + self.end for text in texts]


@lru_cache(maxsize=1)
def shared_encoder(definition: str, end: int | None, most_words: int) -> WordEncoder:
    """One encoder for all tasks that a worker process runs, so that later ones find most words known."""
    return WordEncoder(definition, end, most_words)


@dataclass
class Waiting:
    """Documents not yet packed whole: ids, next token, and how many leading tokens bear no loss."""

    rows: list[tuple] = field(default_factory=list)  # (id, ids)
    start: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    size: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    prompt: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, rows: list[tuple], prompts: list[int]) -> None:
        self.rows += rows
        self.start = np.append(self.start, np.zeros(len(rows), np.int64))
        self.size = np.append(self.size, [len(ids) // 4 for _, ids in rows]).astype(np.int64)
        self.prompt = np.append(self.prompt, prompts).astype(np.int64)

    def drop(self, i: int) -> None:
        self.rows.pop(i)
        self.start, self.size, self.prompt = (np.delete(x, i) for x in (self.start, self.size, self.prompt))


def fill_sequence(waiting: Waiting, limits: Limits) -> list[tuple[object, int, bytes, int]]:
    """Pieces ``(id, start, ids, document tokens)`` of one sequence, taken out of ``waiting``."""
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    left, pieces = most.copy(), []
    while waiting.rows and left[0] > 0 and left[1] > 0:
        tokens = waiting.size - waiting.start
        needs = np.array([tokens, np.ones_like(tokens), np.minimum(tokens, np.maximum(waiting.size - waiting.prompt, 0))]).T
        fits = (needs <= left).all(1)
        if left[1] == 1:  # the last segment should use up what is left
            fits &= tokens == left[0]
        if fits.any():
            i = int(np.argmax(np.where(fits, (needs / most) @ (left / most), -1)))
            take = int(tokens[i])
        else:
            # loss begins after the prompt, so a cut may take all of that and the loss tokens left
            room = np.minimum(np.minimum(tokens, left[0]), np.maximum(waiting.prompt - waiting.start, 0) + left[2])
            i = int(np.argmax(room))
            take = int(room[i])
            if take <= 0:
                break
        row_id, ids = waiting.rows[i]
        start = int(waiting.start[i])
        loss = max(0, start + take - max(start, int(waiting.prompt[i])))
        pieces.append((row_id, start, ids[4 * start:4 * (start + take)], int(waiting.size[i])))
        left -= (take, 1, loss)
        if start + take == waiting.size[i]:
            waiting.drop(i)
        else:
            waiting.start[i] += take
    return pieces


def pack_documents(documents: DataFrame, tokenizer: str, limits: Limits = Limits(), row_id: str = "doc_id",
                   text: str = "text", prompt_tokens: str | None = None, end: int | None = 1, most_words: int = MOST_WORDS) -> DataFrame:
    """One row per piece: ``row_id, start, ids, length, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the file of a tokenizer whose words don't reach across white
    space. Every text is encoded whole and closed by the id ``end``; a null text
    counts as empty. ``prompt_tokens`` may name a column with the number of
    leading tokens that bear no loss (null: 0). Each token lies in exactly one
    piece; pieces of a sequence follow each other from offset 0. ``ids`` holds
    little-endian unsigned 32-bit numbers. A worker remembers the ids of
    ``most_words`` different words; fewer take less memory and more time. Other columns are not read. Sequence
    ids are unique but not dense; no rows give no rows.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("a sequence must hold at least one token, segment and loss token")
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    prompt = F.lit(0) if prompt_tokens is None else F.coalesce(F.col(prompt_tokens).cast("int"), F.lit(0))
    rows = documents.select(F.col(row_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"), prompt.alias("prompt"))
    names = ["id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"]
    id_type = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting, done = shared_encoder(definition.value, end, most_words), Waiting(), []
        number = TaskContext.get().partitionId() << 33

        def close() -> None:
            nonlocal number
            offset = 0
            for row, start, ids, size in fill_sequence(waiting, limits):
                done.append((row, start, ids, len(ids) // 4, size, number, offset))
                offset += len(ids) // 4
            number += 1

        def packed() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
            done.clear()
            return out

        for batch in batches:
            types = [batch.schema.field("id").type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            for at in range(0, batch.num_rows, WINDOW):
                part = batch.slice(at, WINDOW)
                coded = zip(part["id"].to_pylist(), encoder.encode(part["text"].to_pylist()), part["prompt"].to_pylist())
                coded = [row for row in coded if row[1]]
                waiting.add([row[:2] for row in coded], [row[2] for row in coded])
                # very short documents wait until they fill a sequence
                while len(waiting.rows) > WINDOW and (waiting.size - waiting.start).sum() >= limits.tokens:
                    close()
                if done:
                    yield packed()
        while waiting.rows:
            close()
        if done:
            yield packed()

    return rows.mapInArrow(pack, f"id {id_type}, start long, ids binary, length long, doc_tokens long, "
                                 "sequence_id long, offset long").withColumnRenamed("id", row_id)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
