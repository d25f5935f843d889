"""The document operators against brute force, exact libraries and odd rows, on small made-up texts."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sessionflow.llm import byte_pairs, greedy_counts, near_duplicates, packing, personal_data, pseudo_likelihood, quality, sharding, word_tokenizer
from sessionflow.llm.common import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, ids string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: ordinary ones, near and exact copies, and odd cases."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeilnorst", k=rnd.randint(1, 9))) for _ in range(600)]
    plain = [" ".join(rnd.choices(words, k=rnd.randint(30, 300))) for _ in range(40)]
    near = plain[0].split()
    near[3] = "changed"
    odd = [None, "", " ", "one two", "one two", "ONE  two", "a\n\n b\t\tc   d é中文 12345 don't", "x" * 30_000,
           " ".join(["again"] * 3000), "İ ΑΣ 👩‍🚀 ½ \x1c\x85"]
    return plain + [" ".join(near), plain[1], plain[1].upper()] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "host" if i % 3 else None, 0, "taken", "taken") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_personal_data(spark):
    # Made-up personal data.
    text = ("é write a.b@c.example.org or x@y; from 10.0.0.255 not 300.1.1.1, card 4111 1111 1111 1111 "
            "not 4111 1111 1111 1112, call +1 (555) 010-9999 or phone 555-010-1234; IBAN GB82 WEST 1234 5698 7654 32")
    found = {(k, text[a:b]) for k, a, b, _ in personal_data.spans_of(text)}
    assert found == {("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999"), ("local_phone", "555-010-1234"), ("iban", "GB82 WEST 1234 5698 7654 32")}
    assert personal_data.masked("pay BE68 5390 0754 7034 BIC or AB12 BE68 5390 0754 7034 ES91 2100 0418 4502 0005 1332 NOW") == (
        "pay <IBAN> BIC or AB12 <IBAN> <IBAN> NOW")
    assert personal_data.masked("to a@b.cd, thanks") == "to <EMAIL>, thanks"
    assert personal_data.spans_of(None) == personal_data.spans_of("") == []
    long = "a" * 300_000 + "@" + "1" * 300_000
    assert personal_data.spans_of(long) == []


def test_emails_equal_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    rnd = random.Random(1)
    for _ in range(3000):
        text = "".join(rnd.choices("ab._@@. -", k=24))
        assert personal_data.emails(text) == [m.span() for m in pattern.finditer(text)], text


def test_masking_keeps_other_columns(docs):
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_duplicates_in_a_large_group_of_others(spark):
    """Made-up copies of one template, 84 % alike and so not linked, but for four pairs that share a changed word.

    Any two copies have at most one of their nine changed places in common.
    """
    template = [f"w{i}" for i in range(5 * 9 * 23 + 4)]
    rows = []
    for i in range(200):
        words = list(template)
        for x in range(9):
            place = (i // 23 * x + i) % 23
            twins = i % 23 == 0 and x == 0 and i // 23 < 8
            words[5 * (23 * x + place) + 4] = f"twin{i // 46}" if twins else f"c{i}x{x}"
        rows.append((i, " ".join(words)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id != r.component_id} == {23: 0, 69: 46, 115: 92, 161: 138}


def test_sharding(spark, docs):
    sized = sharding.measured(docs, slots=64)
    first = sharding.edited_map(sharding.slot_totals(sized), 4).persist()
    placed = sharding.assigned(sized, first).collect()
    assert len(placed) == docs.count()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_one_more_shard_moves_few_slots(spark):
    even = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    totals = sharding.slot_totals(sharding.measured(even, slots=256)).persist()
    first = sharding.edited_map(totals, 4).persist()
    grown = sharding.edited_map(totals, 5, first, slack=0.01).persist()
    moved = first.join(grown.select("v_slot", F.col("shard").alias("to")), "v_slot").where("shard <> to")
    loads = [r.n for r in grown.groupBy("shard").agg(F.sum("bytes").alias("n")).collect()]
    assert grown.first()["version"] == 2
    fair, slot = sum(loads) / 5, totals.agg(F.max("bytes")).first()[0]
    assert len(loads) == 5
    assert max(loads) <= 1.01 * fair + slot
    assert min(loads) >= fair - 4 * (0.01 * fair + slot)  # four shards may each keep the slack
    assert 0 < moved.count() < first.count() / 3


def test_packing(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, with_ids=True).collect()
    pieces = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + r.ids
    assert {i: np.frombuffer(p, "<u4").tolist() for i, p in pieces.items()} == {
        i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= 1.1 * sum(r.length for r in rows) / 2048 + 1


def test_byte_pairs(docs, texts):
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs)).collect()}
    assert len(got) == len(texts)
    for i, r in got.items():
        assert r.ids == library.encode_ordinary(texts[i] or "") and bytes(r.decoded) == (texts[i] or "").encode()


def test_texts_split_into_the_words_of_their_stretches():
    rnd = random.Random(3)
    signs = ["a", "é", " ", " ", "\n", "\t", "\xa0", "\x85", "\x1c", "\x00", "7", ".", "'s", "漢", "\\1"]
    made = ["", " ", " a", "a  b", "\n a", "a\n b"] + ["".join(rnd.choices(signs, k=rnd.randrange(14))) for _ in range(5000)]
    words = regex.compile(byte_pairs.WORD).findall
    for part in (made, made[:1], [], ["a b"] * 3):
        ends, numbers, stretches = byte_pairs.stretches_of(pa.array(part, pa.string()))
        assert len(set(stretches)) == len(stretches)
        assert [[w for n in numbers[a:b] for w in words(stretches[n])] for a, b in zip(ends, ends[1:])] == [*map(words, part)]


def test_a_worker_remembers_a_bounded_number_of_pieces():
    vocabulary = tokenizer_file("word_bpe_49k.json")
    text = " ".join(f"{i:x}" for i in range(250_000))
    first = word_tokenizer.text_ids([text], vocabulary)
    known = word_tokenizer.remembered(hashlib.sha256(vocabulary).hexdigest(), vocabulary)
    assert len(known) <= 200_000
    assert word_tokenizer.text_ids([text], vocabulary) == first


def test_greedy_counts():
    rnd = random.Random(2)
    for _ in range(200):
        pieces = {"".join(rnd.choices("ab ", k=rnd.randint(1, 4))).encode() for _ in range(8)} | {b"a", b" "}
        counter = greedy_counts.PieceCounter(sorted(pieces))
        for _ in range(20):
            word = (" " + "".join(rnd.choices("ab", k=rnd.randint(1, 12)))).encode()
            at = n = 0
            while at < len(word):
                size = next((s for s in range(4, 0, -1) if word[at:at + s] in pieces and at + s <= len(word)), 0)
                n, at = (n + 1, at + size) if size else (1, len(word))
            assert counter.count(word) == n, (pieces, word)


def test_quality_finds_bad_words(spark):
    """Made-up labels: texts with one telling word are bad."""
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdeilnorst", k=5)) for _ in range(400)]
    rows = [(i, " ".join(rnd.choices(words, k=60) + ["nasty"] * (i % 4 == 0)), "en", "h") for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None, None)], "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 5 != 7), int(i % 4 == 0)) for i in range(300)],
                                   "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.judge(docs, labels).collect()}
    right = [got[i] == (i % 4 != 0) for i in range(300, 600)]
    assert len(got) == 601 and np.mean(right) > 0.9


def test_pseudo_likelihood_learns_every_word(spark):
    """Made-up texts of one repeated sentence of 16 words, each of which follows from its neighbours."""
    rows = [(i, " ".join([f"w{i}" for i in range(16)] * 50)) for i in range(100)]
    got = pseudo_likelihood.pseudo_likelihood(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).first()
    assert got.mean > -1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for result in (personal_data.find_personal_data(none), near_duplicates.near_duplicates(none),
                   packing.pack_documents(none), byte_pairs.encode(none), greedy_counts.count_pieces(none),
                   quality.judge(none, labels), pseudo_likelihood.pseudo_likelihood(none),
                   sharding.edited_map(sharding.slot_totals(sharding.measured(none)), 4)):
        assert result.count() == 0


def test_pipeline_drops_copies_of_80_percent(spark):
    """Made-up texts of 101 shingles, 82 % alike."""
    words = [f"w{i}" for i in range(105)]
    near = [f"c{i}" if i in (30, 60) else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id bigint, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()] == [1]


def test_pipeline_decides_by_row(spark, tmp_path, monkeypatch):
    """Made-up rows without an id, and with a repeated one; those with the word bad are judged bad."""
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(1, "one text of six words here"), (1, "one text of six words here"), (1, "this is quite another text"),
            (1, "a bad text"), (None, "a bad text too"), (None, "a text that has no id"), (None, "nor has this text any id")]
    docs = spark.createDataFrame([(*r, "en", "host") for r in rows], "doc_id bigint, text string, lang string, source string")
    monkeypatch.setattr(quality, "judge", lambda docs, labels, id_col="doc_id": docs.select(
        F.col(id_col).alias("doc_id"), (~F.col("text").contains("bad")).alias("kept")))
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    texts = [text for _, text in rows if "bad" not in text]
    assert sorted(r.text for r in good.collect()) == sorted(texts)
    kept = corpus_pipeline.keep_one_of_each(spark, good, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(set(texts))


def test_pipeline_numbers_rows_apart_from_own_columns(spark, tmp_path, monkeypatch):
    """Made-up rows that bring a row_id of their own, the same one in each."""
    rows = [(0, 1, "one text of six words here"), (0, 1, "one text of six words here"), (0, None, "quite another text")]
    docs = spark.createDataFrame(rows, "row_id bigint, doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted({text for *_, text in rows})
    kept.write.parquet(f"{tmp_path}/kept")
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(f"{tmp_path}/kept"), "").collect()
    assert len({r["_row_id"] for r in pieces}) == len(pieces) == 2


@pytest.mark.parametrize("rows", [[], [(0, 1, 0), (1, 0, 0)], [(0, 1, 0), (1, 1, 1)], [(0, 1, 0), (1, 1, 0)]])
def test_quality_without_labels_of_both_kinds(spark, rows):
    """Made-up texts; only a label that is both given and denied may reject any."""
    docs = spark.createDataFrame([(i, f"text {'good' if i % 2 == 0 else 'bad'}", "en", "h") for i in range(10)],
                                 "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in quality.judge(docs, labels).collect() if r.kept}
    told = bool(rows) and (len({r[1] for r in rows}) > 1 or len({r[2] for r in rows}) > 1)
    assert kept >= {0, 2, 4, 6, 8} and (told or len(kept) == 10)


def test_secrets(spark):
    """Keys and passwords made up for the test."""
    text = ("api_key = \"9f8a7b6c5d4e3f2a1b0c\" then password: hunter2hunter2 and AKIA" + "ABCDEFGH12345678"
            + " but no secret: tomorrow, token of thanks")
    assert personal_data.masked(text) == ("api_key = \"<SECRET>\" then password: <SECRET> and <SECRET>"
                                          " but no secret: tomorrow, token of thanks")


def test_pipeline_stages_hand_few_texts_at_once_to_python(spark, monkeypatch):
    """Also a stage called by itself, and for the result that it leaves to its caller. Made-up texts."""
    setting = corpus_pipeline.BATCH_SETTING
    docs = spark.range(2500).coalesce(1).selectExpr("id AS doc_id", "'a text' AS text")
    monkeypatch.setattr(personal_data, "mask_personal_data", lambda docs: docs.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches), "rows bigint"))
    usual = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "10000")
        assert max(r.rows for r in corpus_pipeline.mask_personal(spark, docs, "").collect()) <= corpus_pipeline.BATCH_ROWS
        spark.conf.set(setting, "10")
        assert max(r.rows for r in corpus_pipeline.mask_personal(spark, docs, "").collect()) == 10
    finally:
        spark.conf.set(setting, usual)


def test_packing_places_pieces_without_their_ids(spark):
    """Only the length and rank of made-up pieces go to Python, not their ids."""
    pieces = spark.createDataFrame([(i, 0, 5 + i % 2, bytes(20)) for i in range(9)], "doc_id bigint, piece int, length bigint, ids binary")
    placed = packing.packed(pieces, 12)
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython [place(length" in plan and "MapInArrow" not in plan
    assert sorted((r.sequence_id, r.offset, r.length) for r in placed.collect()) == [
        (0, 0, 6), (0, 6, 6), (1, 0, 6), (1, 6, 6), (2, 0, 5), (2, 5, 5), (3, 0, 5), (3, 5, 5), (4, 0, 5)]


def test_pipeline_on_odd_tables(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert packed.count() > 0
    assert hashlib.sha256(packed.first()["ids"]).hexdigest()
