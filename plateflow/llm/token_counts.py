"""Token counts of a byte-pair vocabulary without producing token ids.

A text is cut into pieces by the vocabulary's pre-tokenising pattern. Within a piece the
adjacent pair of lowest rank merges first, the leftmost of equal ones. The symbols form a
linked list and the candidate pairs a heap, so a piece of n bytes takes O(n log n) however
long it is. Each merge removes one symbol: the count is the initial number of symbols less
the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from plateflow.llm import tables

#: The published split pattern of byte-level byte-pair vocabularies.
PIECE = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces whose counts a worker remembers; it starts afresh beyond that.
REMEMBERED = 1_000_000
SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in such vocabularies: printable
    Latin-1 bytes stand for themselves, the others for characters from 256 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def count_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after all merges."""
    n = count = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(r, i, pair) for i in range(n - 1)
            if (r := ranks.get(pair := (symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has merged with another symbol meanwhile
        symbols[i] += symbols[j]
        symbols[j] = ""
        count -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get(pair := (symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, pair))
        if (h := before[i]) >= 0 and (r := ranks.get(pair := (symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h, pair))
    return count


class PieceCounts(dict):
    """Token count of each piece, worked out when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        super().__init__()
        self.ranks, self.symbols = ranks, byte_symbols()

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        symbols = self.symbols
        self[piece] = n = count_symbols([symbols[b] for b in piece.encode()], self.ranks)
        return n


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for the vocabulary file, without
    begin or end tokens; strings of special tokens within a text count as one token each."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.counts = PieceCounts({pair: rank for rank, pair in enumerate(merges)})
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, PIECE.findall(p))) for p in parts)


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``vocabulary_path`` names a ``tokenizers`` JSON file that the session can read. Its text
    goes to each executor once; a vocabulary's size does not depend on the corpus.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            tokens = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return tables.texts(docs).mapInArrow(run, SCHEMA)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents for the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return count_tokens(tables.documents(spark, tables_dir),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
