"""Token files, packing, sharding and neighbours on small tables."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from ledgermatch.llm import neighbours, packing, sharding, token_files
from ledgermatch.session import new_run_dir
from tokenizers import Tokenizer

TEXTS = {5: "It's a Test, isn't it?  <|endoftext|>", 1: None, 3: "", 9: "naïve Éclair\n\n  x \x1c y z " * 40, 7: "a b"}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts=TEXTS):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def whole(name, text):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


@pytest.mark.parametrize("end_id, id_bytes", [(2, 2), (70_000, 4)])
def test_token_files_hold_the_ids_in_document_order(spark, end_id, id_bytes):
    path = new_run_dir(spark, "token-test")
    parts = token_files.write_token_files(documents(spark), path, vocabulary("word_bpe_49k.json"), end_id)
    assert {r.id_bytes for r in parts.collect()} == {id_bytes}
    got = token_files.read_token_files(spark, path, parts).orderBy("doc_id").collect()
    start = 0
    for row, doc_id in zip(got, sorted(TEXTS), strict=True):
        ids = whole("word_bpe_49k.json", TEXTS[doc_id])
        ids[-1] = end_id
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_an_empty_table(spark):
    path = new_run_dir(spark, "token-test")
    parts = token_files.write_token_files(documents(spark, {}), path, vocabulary("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, path, parts).count() == 0


def test_packing_keeps_every_token_in_place(spark):
    got = packing.pack(documents(spark), vocabulary("byte_bpe_50k.json"), 2, 64).collect()
    for doc_id, text in TEXTS.items():
        ids, own = whole("byte_bpe_50k.json", text), sorted(r for r in got if r.doc_id == doc_id)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 64 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert packing.pack(documents(spark, {}), vocabulary("byte_bpe_50k.json"), 2, 64).count() == 0


def test_two_shorter_pieces_replace_the_shortest():
    # Greedily, 6 + 3 leaves a gap of one token; 2 + 2 fill it.
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10) == [(1, [6, 2, 2]), (1, [3])]


def test_plan_uses_every_piece_once():
    counts = {k: 1 + k * 7 % 13 for k in range(1, 100)}
    used = Counter()
    for repeats, lengths in packing.plan_sequences(counts, 100):
        assert sum(lengths) <= 100
        used.update({k: n * repeats for k, n in Counter(lengths).items()})
    assert used == counts


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = [(i, "x") for i in range(2000)] + [(None, "x"), (5, "x")]
    got = sharding.assign_shards(spark.createDataFrame(rows, "id long, slot string"), "id", 7).collect()
    assert len(got) == 2002 and all(r.grown_shard in (r.shard, 7) for r in got)
    assert 150 < sum(r.grown_shard == 7 for r in got) < 350
    for shard in range(7):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own))) and 200 < len(own) < 380


def test_jump_hash_follows_one_key_at_a_time():
    def one(key, shards):
        at, reach = -1, 0
        while reach < shards:
            at, key = reach, (key * 2862933555777941757 + 1) % 2**64
            reach = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    keys = np.random.default_rng(1).integers(0, 2**63, 500, np.uint64)
    assert sharding.jump_hash(keys, 24).tolist() == [one(int(k), 24) for k in keys]


def test_neighbours_find_nine_of_ten(spark):
    vectors = np.random.default_rng(3).standard_normal((1500, 24))
    vectors[700:720] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] * 24), (None, rows[1][1]), (5400, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 100 = 0"), 10, block=400).collect()
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(np.square(vectors - vectors[q]).sum(axis=1))
        distance[q] = np.inf
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r.score - distance[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(1500), distance))[:10].tolist()))
    assert hits >= 135 and {r.query_id for r in got} == set(range(0, 1500, 100))
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(700, 710))
