"""Byte-level BPE encoding and decoding of whole texts.

Texts are dealt out once, packed, into parts of a bounded size, and each part lists its
distinct words. A fold of Spark's higher-order functions over a distinct word's byte array
merges, step by step, the neighbouring pair of the lowest rank, looked up in a literal
table of all ranked pairs. The codes go back to the parts that hold their words. Decoding
joins the byte pieces of a text's ids.

A null text counts as an empty one: it has no ids, and decodes to no bytes. Repeated rows
are encoded once each. Words of more than ``LONG_WORD`` bytes, for which a fold would take
the square of their length, are merged with a heap, to the same ids.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import small_batches, tokenizer_file

#: How a text is split before encoding.
WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Unicode's white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stands between pieces of text; a byte that no text holds.
EDGE = b"\xff"
#: Bytes of text in one part, about.
PART_BYTES = 20 << 20
#: A word is encoded once for so many parts, which bounds the list of parts that wait for it.
PARTS_TOGETHER = 4096
LONG_WORD = 256  # a power of two
#: Ranks are below 2 to the power of this.
RANK_BITS = 20
FREE = 1 << 50


def read_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def ranked_pairs(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """For each token of two bytes or more, the pair of tokens whose merge makes it."""
    pairs = {}
    for token, own in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, own) for a, b in zip(parts, parts[1:], strict=False)]
            at = joined.index(min(joined))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            pairs[ranks[parts[0]], ranks[parts[1]]] = own
    return pairs


def pair_table(pairs: dict[tuple[int, int], int]) -> tuple[list[int], list[int]]:
    """The ranks of all pairs in one array: that of (a, b) stands, marked with a, at starts[a] + b.

    Each a has its own start, chosen so that no two pairs share a place.
    """
    rows = defaultdict(dict)
    for (a, b), rank in pairs.items():
        rows[a][b] = a << RANK_BITS | rank
    width = 1 + max(max(row) for row in rows.values())
    slots = np.full(8 * len(pairs) + 2 * width, FREE, dtype=np.int64)
    starts = np.full(1 + max(max(p) for p in pairs), len(slots), dtype=np.int64)
    draw = np.random.default_rng(0)
    for a, row in sorted(rows.items(), key=lambda item: -len(item[1])):
        fits = ()
        while not len(fits):
            fits = draw.integers(0, len(slots) - width, 200)
            for b in row:
                fits = fits[slots[fits + b] == FREE]
        starts[a] = fits[0]
        slots[fits[0] + np.fromiter(row, np.int64)] = list(row.values())
    return starts.tolist(), slots.tolist()


def literal(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def folded(word: Column, ranks: dict[bytes, int], pairs: dict[tuple[int, int], int]) -> Column:
    """The token ids of a binary ``word``."""
    starts, slots = (literal(value, "array<bigint>") for value in pair_table(pairs))
    single = literal([ranks[bytes([b])] for b in range(256)], "array<bigint>")

    def merge(tokens: Column, _: Column) -> Column:
        """Rank and place of a pair stand in one number, so the smallest is the leftmost of the lowest rank."""
        def ranked(a: Column, i: Column) -> Column:
            rank = F.get(slots, F.get(starts, a) + F.get(tokens, i + 1)).bitwiseXOR(F.shiftleft(a, RANK_BITS))
            return rank * LONG_WORD + i

        def join(low: Column) -> Column:
            i = low.bitwiseAND(LONG_WORD - 1).cast("int")
            return F.when(low < LONG_WORD << RANK_BITS, F.concat(
                F.slice(tokens, F.lit(1), i), F.array(F.shiftright(low, (LONG_WORD - 1).bit_length())),
                F.slice(tokens, i + 3, F.lit(LONG_WORD)))).otherwise(tokens)

        return F.get(F.transform(F.array(F.array_min(F.transform(tokens, ranked))), join), F.lit(0))

    start = F.transform(F.split(F.decode(word, "ISO-8859-1"), ""), lambda c: F.get(single, F.ascii(c)))
    return F.aggregate(F.sequence(F.lit(2), F.greatest(F.lit(2), F.octet_length(word))), start, merge)


def merged(ids: list[int], pairs: dict[tuple[int, int], int]) -> list[int]:
    """``ids`` after all merges, lowest rank first and leftmost among equals."""
    ids, end = [*ids], len(ids)
    before, after = list(range(-1, end)), list(range(1, end + 1))
    waiting = [(pairs[p], i, *p) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if p in pairs]
    heapq.heapify(waiting)
    while waiting:
        rank, i, a, b = heapq.heappop(waiting)
        j = after[i]
        if ids[i] != a or j == end or ids[j] != b:
            continue  # one of the two has been merged since
        ids[i], ids[j], after[i] = rank, -1, after[j]
        before[after[j]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < end and (pair := (ids[left], ids[right])) in pairs:
                heapq.heappush(waiting, (pairs[pair], left, *pair))
    return [i for i in ids if i >= 0]


def as_strings(texts: pa.Array) -> list[str]:
    """``texts``, none of them null, as Python strings. One call for all takes a tenth of the time of ``to_pylist``."""
    if not len(texts):
        return []
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.cast(pa.binary())), EDGE)
    return joined[0].as_py().decode(errors="surrogateescape").split(EDGE.decode(errors="surrogateescape"))


def by_part(batches: Iterator[pa.RecordBatch], limit: int = 16 << 20) -> Iterator[tuple]:
    """Rows in runs of about ``limit`` bytes, each run ordered by its first column, the part:
    the parts in it, where their rows start and end, and the other columns."""
    def ordered(held: list[pa.RecordBatch]) -> tuple:
        run = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        order = np.argsort(run.column(0).to_numpy(), kind="stable")
        run = run.take(pa.array(order))
        parts, starts = np.unique(run.column(0).to_numpy(), return_index=True)
        return parts, starts, [*starts[1:], run.num_rows], run.select(range(1, run.num_columns))

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in (piece for whole in batches for piece in small_batches(whole, limit)):
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield ordered(held)
            held, size = [], 0
    if sum(batch.num_rows for batch in held):
        yield ordered(held)


def packed_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each part and their ids, compressed: how many words, where each word and
    each word's ids end, the ids and the words' bytes."""
    for parts, starts, ends, batch in by_part(batches):
        sizes, packed = [], []
        for start, end in zip(starts, ends, strict=True):
            words, ids = batch.column(0).slice(start, end - start), batch.column(1).slice(start, end - start)
            numbers = [[len(words)], np.cumsum(pc.binary_length(words)), np.cumsum(pc.list_value_length(ids)), ids.flatten()]
            plain = np.concatenate(numbers).astype(np.int32).tobytes() + "".join(as_strings(words)).encode()
            sizes.append(len(plain))
            packed.append(pa.compress(plain, "zstd", asbytes=True))
        yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())],
                                         ["part", "size", "packed"])


def unpacked_codes(packed: bytes, size: int) -> tuple[pa.Array, pa.Array]:
    """Words and their lists of ids, as :func:`packed_codes` took them."""
    plain = pa.decompress(packed, size, "zstd")
    n = int(np.frombuffer(plain, np.int32, 1)[0])
    word_ends, id_ends = np.frombuffer(plain, np.int32, 2 * n, 4).reshape(2, n)
    ids = np.frombuffer(plain, np.int32, id_ends[-1], 4 + 8 * n)
    offsets = lambda ends: pa.array(np.concatenate([[0], ends]).astype(np.int32))
    text = plain.slice(4 + 8 * n + 4 * len(ids))
    return (pa.StringArray.from_buffers(n, offsets(word_ends).buffers()[1], text),
            pa.ListArray.from_arrays(offsets(id_ends), pa.array(ids)))


def stretches_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Where each text's stretches end, all stretches as numbers, and the distinct ones that these stand for.

    No word crosses from a visible character to white space. Texts are cut there, at blanks at least, so a
    text splits into the words of its stretches, and each distinct one is split only once.
    """
    marked = pc.replace_substring(texts.cast(pa.binary()), " ", EDGE + b" ")
    spaced = pc.match_substring_regex(texts, f"[{SPACE}] ")  # here not every blank follows a visible character
    if pc.any(spaced).as_py():
        cut = pc.replace_substring_regex(texts.filter(spaced), f"([^{SPACE}])([{SPACE}])", b"\\1" + EDGE + b"\\2")
        marked = pc.replace_with_mask(marked, spaced, cut.cast(pa.binary()))
    cuts = pc.split_pattern(marked, EDGE)
    found = cuts.flatten().dictionary_encode()
    ends = np.cumsum(np.concatenate([[0], pc.list_value_length(cuts).to_numpy()]))
    return ends, found.indices.to_numpy(), as_strings(found.dictionary)


def distinct_words(stretches: set[str], word: regex.Pattern) -> set[str]:
    """The words of all ``stretches``. Those from a blank to a visible character split alike when
    joined, which takes one call for all of them."""
    whole = {s for s in stretches if s[0] == " " and not s[-1].isspace()}
    return set(word.findall("".join(whole))).union(*map(word.findall, stretches - whole))


def joined_lists(lists: pa.ListArray, places: list[list[int]]) -> pa.ListArray:
    """For each entry of ``places``, the ``lists`` at these places as one."""
    own = lists.take(pa.array(np.fromiter(chain.from_iterable(places), np.int32)))
    ends = np.cumsum([0, *map(len, places)])
    return pa.ListArray.from_arrays(pa.array(own.offsets.to_numpy()[ends]), own.values)


def encode(docs: DataFrame, tokenizer: str = "byte_bpe_50k.tiktoken", tokenizer_dir: str | None = None,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id and ids, an array of token ids."""
    ranks = read_ranks(tokenizer_file(tokenizer, tokenizer_dir))
    pairs = ranked_pairs(ranks)
    single = [ranks[bytes([b])] for b in range(256)]
    word = regex.compile(WORD)
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    part = F.pmod(F.xxhash64(F.col(id_col), text), F.lit(max(1, -(-size // PART_BYTES))))
    texts = docs.select(part.alias("part"), F.col(id_col).alias("doc_id"), text.alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents of each part as compressed Arrow streams."""
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        for parts, starts, ends, batch in by_part(batches):
            packed = []
            for start, end in zip(starts, ends, strict=True):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.slice(start, end - start))
                packed.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(packed, pa.binary())], ["part", "packed"])

    def unpacked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for packed in table["packed"]:
            for batch in pa.ipc.open_stream(packed.as_buffer()):
                yield from small_batches(batch, 2 << 20)

    def words_in(table: pa.Table) -> pa.Table:
        stretches: set[str] = set()
        for batch in unpacked(table):
            stretches.update(stretches_of(batch.column(1))[2])
        found = distinct_words(stretches - {""}, word)
        held = [w.encode() for w in found]
        long = [merged([single[b] for b in w], pairs) if len(w) > LONG_WORD else None for w in held]
        return pa.table({"part": pa.array([table["part"][0].as_py()] * len(held), pa.int64()),
                         "word": pa.array(held, pa.binary()), "long": pa.array(long, pa.list_(pa.int64()))})

    def put_codes(table: pa.Table, codes: pa.Table) -> pa.Table:
        places: dict[str, int] = {}
        held = [pa.array([], pa.list_(pa.int32()))]
        for row in codes.select(["packed", "size"]).to_pylist():
            words, ids = unpacked_codes(row["packed"], row["size"])
            places.update(zip(as_strings(words), range(len(places), len(places) + len(words)), strict=True))
            held.append(ids)
        ids = pa.concat_arrays(held)
        numbered: dict[str, int] = defaultdict(count().__next__)
        texts_as_numbers = []
        for batch in unpacked(table):
            ends, numbers, found = stretches_of(batch.column(1))
            own = np.fromiter(map(numbered.__getitem__, found), np.int32, len(found))
            texts_as_numbers.append((batch.column(0), ends, own[numbers]))
        ids = joined_lists(ids, [[places[s]] if s in places else [places[w] for w in word.findall(s)] for s in numbered])
        done = []
        for doc_ids, ends, numbers in texts_as_numbers:
            own = ids.take(pa.array(numbers))
            done.append(pa.RecordBatch.from_arrays(
                [doc_ids, pa.ListArray.from_arrays(pa.array(own.offsets.to_numpy()[ends]), own.values)], ["doc_id", "ids"]))
        return pa.Table.from_batches(done)

    dealt = texts.mapInArrow(pack, "part bigint, packed binary")
    used = dealt.groupBy("part").applyInArrow(words_in, "part bigint, word binary, long array<bigint>")
    short = F.when(F.octet_length("word") <= LONG_WORD, F.col("word")).otherwise(F.lit(b""))
    codes = (used.groupBy("word", F.floor(F.col("part") / PARTS_TOGETHER).alias("together"))
             .agg(F.collect_list("part").alias("parts"), F.first("long").alias("long"))
             .select("parts", "word", F.coalesce("long", folded(short, ranks, pairs)).cast("array<int>").alias("ids"))
             .select(F.explode("parts").alias("part"), F.col("word").cast("string").alias("word"), "ids")
             .mapInArrow(packed_codes, "part bigint, size int, packed binary"))
    return dealt.groupBy("part").cogroup(codes.groupBy("part")).applyInArrow(put_codes, "doc_id bigint, ids array<int>")


def decode(encoded_docs: DataFrame, tokenizer: str = "byte_bpe_50k.tiktoken",
           tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded_docs`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for.

    Pieces are joined as Latin-1 text, where each character is one byte. Ids that the
    vocabulary lacks stand for no bytes.
    """
    pieces = {rank: token for token, rank in read_ranks(tokenizer_file(tokenizer, tokenizer_dir)).items()}
    by_rank = literal([pieces.get(rank, b"").decode("latin-1") for rank in range(max(pieces) + 1)], "array<string>")
    joined = F.array_join(F.transform("ids", lambda i: F.get(by_rank, i)), "")
    return encoded_docs.select("doc_id", "ids", F.encode(joined, "ISO-8859-1").alias("decoded"))
