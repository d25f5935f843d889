"""Counts greedy word pieces with one linear pass over each word.

A trie over the vocabulary gets failure links. When no longer match exists, the link
leads to the node of what is left after the longest pieces have been taken, and the
number of pieces taken on the way is stored with it. So every byte is read once and no
piece is ever built: a word's length in pieces is the sum of the numbers met.

A word is what stands between white space, read with one leading space. A word that the
vocabulary cannot cover counts as one piece. A null or empty text has no words and no
pieces.
"""

from __future__ import annotations

import base64
import functools
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from sessionflow.llm.common import map_batches, tokenizer_file

REMEMBERED = 600_000


class PieceCounter(dict):
    """Maps a word to its number of greedy pieces; remembers a bounded number of words."""

    def __init__(self, pieces: list[bytes]):
        super().__init__()
        step: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in pieces:
            at = 0
            for byte in piece:
                if byte not in step[at]:
                    step[at][byte] = len(step)
                    step.append({})
                    ends.append(False)
                at = step[at][byte]
            ends[at] = True
        link, taken = [-1] * len(step), [0] * len(step)
        rows = [(0, byte, node) for byte, node in step[0].items()]
        for above, byte, node in rows:  # in order of depth, as each row adds those below it
            rows += [(node, b, below) for b, below in step[node].items()]
            if ends[node]:
                link[node], taken[node] = 0, 1
                continue
            at, count = link[above], taken[above]
            while at >= 0 and byte not in step[at]:
                count += taken[at]
                at = link[at]
            if at >= 0:
                link[node], taken[node] = step[at][byte], count
        self.step, self.link, self.taken = step, link, taken

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = self.count(b" " + word)
        return count

    def count(self, word: bytes) -> int:
        step, link, taken, at, pieces = self.step, self.link, self.taken, 0, 0
        for byte in word:
            while byte not in step[at]:
                pieces += taken[at]
                at = link[at]
                if at < 0:
                    return 1
            at = step[at][byte]
        while at:
            pieces += taken[at]
            at = link[at]
            if at < 0:
                return 1
        return pieces


@functools.lru_cache(maxsize=2)
def counter(digest: str, ranks: bytes) -> PieceCounter:
    return PieceCounter([base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line])


def count_pieces(docs: DataFrame, tokenizer: str = "byte_bpe_50k.tiktoken", tokenizer_dir: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_words and n_pieces under the vocabulary of ``tokenizer``. Repeated
    rows are counted once each; other columns are not read."""
    ranks = tokenizer_file(tokenizer, tokenizer_dir)
    digest = hashlib.sha256(ranks).hexdigest()

    def work(batch: pa.RecordBatch) -> dict:
        known = counter(digest, ranks)
        words = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "n_words": list(map(len, words)),
                "n_pieces": [sum(map(known.__getitem__, w)) for w in words]}

    return map_batches(docs.select(id_col, text_col), work, "doc_id bigint, n_words bigint, n_pieces bigint")
