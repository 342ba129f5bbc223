"""Encoding texts as ids of a merge-type SentencePiece vocabulary, and decoding them.

Merging pairs one by one gives each text one sequence of pieces. This module finds the same
sequence from left to right: an Aho-Corasick automaton lists the vocabulary's pieces at every
position, the longest is tried first, and a piece is taken only if it is compatible with the
one before it, that is, if merging the characters of both again gives just these two. Where no
piece fits, the position is marked in a bit field as one that no piece may end at, and the
search steps back by one piece. A sequence in which all neighbours are compatible is the one
that merging gives, so each position fails at most once and the time stays linear.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import tables
from plateflow.llm.words import Remembered

#: Ways to cut a text, in which ``▁`` stands for a space, into words: letters apart from all else
#: (superscripts and fractions are no letters), at spaces only, or not at all.
WORDS = [re.compile(r"▁*[^\W\d_²³¹¼½¾]+|▁*(?:[^\w▁\n]|[\d_²³¹¼½¾])+|▁+|\n"), re.compile("▁+[^▁]*|[^▁]+"),
         re.compile("(?s:.+)")]


class PieceEncoder:
    """Encodes texts for one merge-type model with byte pieces for unknown characters."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        byte_ids = []
        for i in range(self.library.get_piece_size()):
            if self.library.is_byte(i):
                byte_ids.append(i)
            elif not (self.library.is_control(i) or self.library.is_unknown(i)):
                self.ids[self.library.id_to_piece(i)] = i
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte pieces")
        self.byte_ids = byte_ids
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.packed = Remembered(self.pack)
        # A piece that merging never builds from its own characters occurs in no text.
        usable = {piece for piece in self.ids if self.merge(piece) == [piece]}
        self.pieces_at = ahocorasick.Automaton()
        self.most = max(map(len, usable))
        self.shorter: dict[str, str] = {}  # the next piece to try at the same position
        for piece in usable:
            self.pieces_at.add_word(piece, len(piece))
            if len(piece) > 1:
                self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in usable),
                                           piece[0])
        self.pieces_at.make_automaton()
        # No piece crosses the border between two words, so words are encoded one by one.
        self.words = next(w for w in WORDS if all(w.findall(piece) == [piece] for piece in self.ids))
        self.compatible = Remembered(lambda pair: self.merge(pair[0] + pair[1]) == list(pair))
        self.encoded = Remembered(self.encode_word, 250_000)

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the pair of the highest score first, the
        leftmost of equal ones."""
        symbols = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return symbols
            i = scores.index(best)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]

    def pack(self, piece: str) -> bytes:
        """The id of a piece, or those of its bytes if the vocabulary does not hold it."""
        ids = [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return np.array(ids, "<u4").tobytes()

    def split(self, text: str) -> list[str]:
        """The pieces of a text of any length."""
        pieces: list[str] = []
        start = 0
        for last, length in self.pieces_at.iter_long(text):
            pieces.extend(text[start:last + 1 - length])  # characters without a piece
            start = last + 1
            pieces.append(text[start - length:start])
        pieces.extend(text[start:])
        for i, pair in enumerate(zip(pieces, pieces[1:]), 1):
            if not self.compatible[pair]:
                return self.search(text, pieces[:i], pieces[i])
        return pieces

    def longest(self, text: str, start: int) -> str:
        """The longest piece at a position, or the character there if no piece begins with it."""
        for last, length in self.pieces_at.iter_long(text, start, min(start + self.most, len(text))):
            if last + 1 - length == start:
                return text[start:last + 1]
            break
        return text[start]

    def search(self, text: str, taken: list[str], piece: str) -> list[str]:
        """The pieces of a text by backtracking, after those ``taken`` and from ``piece`` on."""
        n = len(text)
        failed = bytearray(n // 8 + 1)
        start = sum(map(len, taken))
        while start < n:
            while piece:
                end = start + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not taken or self.compatible[taken[-1], piece]):
                    break
                piece = self.shorter.get(piece, "")
            if piece:
                taken.append(piece)
                start = end
                piece = self.longest(text, start) if start < n else ""
            else:
                failed[start >> 3] |= 1 << (start & 7)
                piece = taken.pop()
                start -= len(piece)
                piece = self.shorter.get(piece, "")
        return taken

    def encode_word(self, word: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.split(word)))

    def encode(self, text: str) -> bytes:
        """All ids of a text, with begin and end, as little-endian unsigned 32-bit numbers."""
        words = self.words.findall(self.library.normalize(text))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return b"".join([begin, *map(self.encoded.__getitem__, words), end])


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _shared_model(spark: SparkSession, model_path: str):
    """The model file on every executor; its size does not depend on the corpus."""
    with open(model_path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs``: the ids of its text, begin and end included,
    packed as little-endian unsigned 32-bit numbers.

    A null text counts as empty and has the begin and end ids only. Repeated rows are encoded
    each, and other columns are ignored.
    """
    model = _shared_model(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            ids = [encoder.encode(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return tables.texts(docs).mapInArrow(run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, text`` for rows that ``encode_texts`` made."""
    model = _shared_model(encoded.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = [library.decode(np.frombuffer(i.as_py(), "<u4").tolist()) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def encoded_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every document, to compare encodings of a
    corpus without keeping them; the model is ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``
    unless another is named."""
    path = model_path or tables.tokenizer_file("piece_bpe_32k.model")
    return decode_texts(encode_texts(tables.documents(spark, tables_dir), path), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
