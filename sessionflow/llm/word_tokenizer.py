"""Token ids of the lower-casing word-end BPE tokenizer, fast enough for whole corpora.

Texts are cut at plain white space, where this tokenizer never joins tokens, and each
distinct piece is encoded once per worker. Its merges are given to a byte-pair coder in
which one byte that no text holds stands for the end of a word.
"""

from __future__ import annotations

import functools
import hashlib
import json
import struct
import unicodedata
from collections.abc import Callable

import regex
import tiktoken

END = b"\xff"
#: What counts as one word: contractions, runs of letters, single digits, runs of other signs.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Pieces remembered by a worker before it starts anew; keeps its memory bounded.
REMEMBERED = 200_000


def byte_of_sign() -> dict[str, int]:
    """The printable sign that stands for each byte in vocabulary files of this kind."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def piece_coder(digest: str, vocabulary: bytes) -> Callable[[bytes], bytes]:
    """A function from a piece without white space to its ids as little-endian 32-bit numbers."""
    held = json.loads(vocabulary)
    ids, signs = held["model"]["vocab"], byte_of_sign()
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    at_specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def as_bytes(token: str) -> bytes:
        end = token.endswith("</w>")
        return bytes(signs[c] for c in (token[:-4] if end else token)) + END * end

    ranks = {bytes([b]): b for b in range(256)}
    to_id = {b: ids[sign] for sign, b in signs.items() if sign in ids}
    for sign, b in signs.items():
        if f"{sign}</w>" in ids:
            ranks[bytes([b]) + END] = 256 + b
            to_id[256 + b] = ids[f"{sign}</w>"]
    for i, merge in enumerate(held["model"]["merges"]):
        left, right = merge if isinstance(merge, list) else merge.split(" ")
        if ranks.setdefault(as_bytes(left + right), 512 + i) == 512 + i:
            to_id[512 + i] = ids[left + right]
    coder = tiktoken.Encoding("words", pat_str=r"[\s\S]", mergeable_ranks=ranks, special_tokens={})._core_bpe
    packed = [struct.pack("<I", to_id.get(rank, 0)) for rank in range(512 + len(held["model"]["merges"]))]

    def plain(text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        lower = text.lower() if text.isascii() else "".join(map(str.lower, text))
        return b"".join([packed[rank] for word in ([lower] if lower.isalpha() else WORD.findall(lower))
                         for rank in coder.encode_single_piece(word.encode() + END)])

    def encode(piece: bytes) -> bytes:
        text = piece.decode()
        if at_specials is None or "<|" not in text:
            return plain(text)
        return b"".join(struct.pack("<I", special[p]) if p in special else plain(p)
                        for p in at_specials.split(text))

    return encode


class Remembering(dict):
    """Encodes a piece when it is first asked for."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = value = self.encode(piece)
        return value


@functools.lru_cache(maxsize=2)
def remembered(digest: str, vocabulary: bytes) -> Remembering:
    return Remembering(piece_coder(digest, vocabulary))


def text_ids(texts: list[str | None], vocabulary: bytes) -> list[bytes]:
    """Each text's ids as little-endian 32-bit numbers; a null text has none."""
    known = remembered(hashlib.sha256(vocabulary).hexdigest(), vocabulary)
    return [b"".join(map(known.__getitem__, (t or "").encode().split())) for t in texts]
