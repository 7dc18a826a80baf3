"""Text operators against brute force and other libraries, on small and odd rows."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, quality, toxicity
from ledgerlens.llm.jaccard import linked_sets, similar_documents, without_near_copies
from ledgerlens.llm.labelled import labelled_sample
from ledgerlens.llm.mixing import block_quotas, mixed_documents, mixed_texts
from ledgerlens.llm.sharding import shard_records
from ledgerlens.llm.words import WordHashes

#: Made-up texts: null, empty, white space, long, other scripts, signs and repeats.
ODD = [None, "", " \n\t ", "a", "A a", "it's 2024, isn't it?  ", "naïve café été 東京 🙂",
       "x" * 30000, "same words here", "same words here", "<|endoftext|>", "one\r\n\r\ntwo  three\x1c!"]
#: The split pattern as published with the vocabulary.
PUBLISHED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COLUMNS = "doc_id long, text string, source string, size long, target string, id string, shard int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 7, "x", "y", 3) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, COLUMNS)


def test_token_ids_equal_tiktoken_and_decode_to_the_text(spark, odd_docs):
    ranks = bpe.read_ranks(bpe.default_vocabulary())
    model = bpe.model_from_ranks(ranks)
    other = tiktoken.Encoding("test", pat_str=PUBLISHED, mergeable_ranks=ranks, special_tokens={})
    ids = odd_docs.select("text", bpe.token_ids(spark, F.col("text"), model).alias("ids"))
    for row in ids.withColumn("back", bpe.text_bytes(spark, F.col("ids"), model)).collect():
        assert row.ids == other.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    assert ids.limit(0).collect() == []


def test_every_character_is_cut_and_encoded_like_tiktoken():
    ranks = bpe.read_ranks(bpe.default_vocabulary())
    other = tiktoken.Encoding("test", pat_str=PUBLISHED, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(bpe.model_from_ranks(ranks), bpe.newer_characters())
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(every), 5000):
        text = "".join(f"a{c}b {c}1{c}'s!{c} " for c in every[start:start + 5000])
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == other.encode_ordinary(text)


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError):
        bpe.model_from_ranks({b"a": 0, b"b": 2})


def _components(sets, percent):
    first = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                low, high = sorted((first[i], first[j]))
                first = [low if x == high else x for x in first]
    return first


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, n, percent):
    draw = random.Random(5)
    texts = list(ODD)
    for length in (3, 6, 9, 14, 25, 60, 140, 400, 900):
        for _ in range(3):
            words = [f"w{draw.randrange(5000)}" for _ in range(length)]
            texts.append(" ".join(words))
            for changes in (0, 1, 1, 2, 4, 8):
                near = list(words)
                for _ in range(changes):
                    near[draw.randrange(length)] = f"v{draw.randrange(5000)}"
                texts.append(" ".join(near).upper())
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, cluster string, signature int").repartition(5)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower() if (text or "").isascii() else text)
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    rows = similar_documents(docs, n=n, percent=percent).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == _components(sets, percent)
    assert similar_documents(docs.limit(0), n=n, percent=percent).collect() == []


def test_linked_sets_across_tiles():
    draw = np.random.default_rng(1)
    base = [draw.integers(0, 10**6, 40).astype(np.uint64) for _ in range(9)]
    sets = [np.unique(np.r_[base[i % 9][:40 - i % 4], np.uint64(i)]) for i in range(60)]
    expected = _components([set(s.tolist()) for s in sets], 85)
    assert linked_sets(sets, 85, rows=7, columns=16).tolist() == expected


def test_mix_reaches_targets_and_repeats(spark, odd_docs):
    words = [" ".join(["w"] * (5 + i % 90)) for i in range(900)]
    more = spark.createDataFrame(
        [(100 + i, w, ["a", "b", "c", "é"][min(3, i % 40)], 1, "", "", 0) for i, w in enumerate(words)], COLUMNS)
    docs = odd_docs.union(more)
    mixed = mixed_documents(docs, [1, 2, 3])
    rows = mixed.collect()
    assert sorted(rows) == sorted(mixed_documents(docs.repartition(3), [1, 2, 3]).collect())
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
    for source, (target, size) in targets.items():
        assert target <= 3 * size + 1e-6 and abs(taken[source] - target) <= 16
    written = mixed_texts(docs, [1, 2, 3])
    assert written.columns == docs.columns
    lengths = Counter()
    for r in written.collect():
        lengths[r.doc_id] += len(r.text.split())
    assert lengths == Counter({r.id: r.taken for r in rows if r.taken and r.id != 6 and r.id != 11}) + Counter(
        {k: v for k, v in lengths.items() if k in (6, 11)})
    assert mixed_documents(docs.limit(0), [1, 2, 3]).collect() == []


@pytest.mark.parametrize("blocks", [0, 3, 50, 4001])
def test_block_quotas_equal_handing_out_blocks_one_by_one(spark, blocks):
    draw = random.Random(blocks)
    due = {(i % 3, i): draw.choice([0.0, 0.4, 3.7, 60.1, 900.3]) * draw.random() for i in range(80)}
    won = dict.fromkeys(due, 0)
    for _ in range(blocks):
        won[max(due, key=lambda s: due[s] / (2 * won[s] + 1))] += 1
    shards = spark.createDataFrame([(*s, d) for s, d in due.items()], "place long, shard long, due double")
    found = {(r.place, r.shard): r.quota for r in block_quotas(shards, blocks).collect()}
    assert sum(found.values()) == blocks and all(found.get(s, 0) == n for s, n in won.items())


def test_sources_of_a_few_words_stay_in_the_mix(spark):
    texts = [("a", "w " * 400)] + [(f"b{n}", "w " * n) for n in range(1, 8)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    rows = mixed_documents(docs, [1]).collect()
    assert len(rows) == 8 and all(0 < r.taken <= 3 * r["size"] for r in rows)
    assert all(abs(r.taken - r.target) <= (0.5 if r.target < 16 else 8) for r in rows if r.source != "a")


def test_null_and_repeated_ids_count_row_by_row(spark):
    # Made-up documents: ids are missing, shared by different texts, or stored twice.
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    rows = [(None, text(1), "a"), (None, text(2), "a"), (7, text(1), "a"), (5, text(3), "b"), (5, text(3), "b"),
            (5, text(4), "b"), (None, text(5), "b"), (None, text(5), "b"), (9, text(6), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = Counter((r.doc_id, r.component_id) for r in similar_documents(docs).collect())
    assert found == {(None, 7): 1, (None, None): 3, (7, 7): 1, (5, 5): 3, (9, 9): 1}
    kept = Counter((r.doc_id, r.text) for r in without_near_copies(docs).collect())
    assert kept == Counter([(7, text(1)), (None, text(2)), (5, text(3)), (5, text(4)), (None, text(5)), (9, text(6))])
    mixed, lengths = mixed_documents(docs, [1, 2, 3]).collect(), Counter()
    for r in mixed_texts(docs, [1, 2, 3]).collect():
        lengths[r.doc_id, r.source] += len(r.text.split())
    planned = Counter()
    for r in mixed:
        planned[r.id, r.source] += r.taken
    assert len(mixed) == len(rows) and lengths == +planned and lengths[None, "b"] > 0


def test_shards_are_even_gapless_and_split_hot_texts(spark, odd_docs):
    draw = random.Random(2)
    texts = ["hot " * 20 if i % 3 == 0 else "t" * draw.randrange(200) + str(i // 4) for i in range(6000)]
    docs = odd_docs.where("doc_id != 7").union(spark.createDataFrame(
        [(100 + i, t, "", 1, "", "", 0) for i, t in enumerate(texts)], COLUMNS))
    rows = shard_records(docs, 8).collect()
    assert len(rows) == docs.count()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    mean = sum(sizes.values()) / 8
    assert set(sizes) == set(range(8)) and all(abs(s - mean) < 0.05 * mean for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    empty = next(r for r in rows if r.doc_id == 0)
    assert (empty["size"], empty.text_crc32) == (16, 0)
    assert shard_records(docs.limit(0), 8).collect() == []
    homes, hot = {}, next(r.text_crc32 for r in rows if r.doc_id == 100)
    for r in rows:
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert {crc for crc, found in homes.items() if len(found) > 1} == {hot}


def test_shards_take_repeated_and_missing_ids_and_large_texts(spark):
    texts = ["a" * 4000] * 5 + ["b" * 9000] + [None, ""] * 40 + [f"t{i}" * 9 for i in range(2000)]
    ids = [None, 1, 1] * len(texts)
    docs = spark.createDataFrame([(i, t) for i, t in zip(ids, texts)], "doc_id long, text string")
    rows = shard_records(docs, 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(ids[:len(texts)])
    assert len({(r.shard, r.slot) for r in rows}) == len(texts)
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) < 1.05 * min(sizes)
    assert all(len({r.shard for r in rows if r["size"] == size}) == 1 for size in (16, 4016, 9016))


def _labelled(spark, texts, labels):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, mark int")
    return docs, labelled_sample(docs, known, "mark", 500)


def test_quality_model_separates_unseen_texts_and_scores_odd_ones(spark, odd_docs):
    draw = random.Random(4)
    plain = lambda: " ".join(draw.choice(["river", "stone", "of", "the", "walks", "green"]) for _ in range(80)) + "."
    junk = lambda: " ".join(draw.choice(["BUY", "###", "NOW!!", "$$$"]) for _ in range(80))
    texts = [plain() if i % 2 else junk() for i in range(400)] + [plain(), junk()]
    docs, sample = _labelled(spark, texts, [i % 2 for i in range(400)])
    model = quality.fit_quality(sample)
    scores = [r[0] for r in docs.orderBy("doc_id").select(model.score(spark, F.col("text"))).collect()]
    assert scores[400] > 0.9 and scores[401] < 0.1
    odd = [r[0] for r in odd_docs.select(model.score(spark, F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in odd)
    assert quality.fit_quality(sample.limit(0)).bias == 0


def test_toxicity_model_finds_rare_words_and_scores_odd_texts(spark, odd_docs):
    draw = random.Random(6)
    text = lambda bad: " ".join([f"w{draw.randrange(3000)}" for _ in range(60)] + ["Nitwit!"] * bad)
    texts = [text(i % 4 == 0) for i in range(480)] + [text(1), text(0)]
    docs, sample = _labelled(spark, texts, [int(i % 4 == 0) for i in range(480)])
    model = toxicity.fit_toxicity(sample)
    scores = [r[0] for r in docs.orderBy("doc_id").select(model.score(spark, F.col("text"))).collect()]
    assert scores[480] >= 0.7 > scores[481] and len(model.features) < 50
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(model.score(spark, F.col("text"))).collect())
    assert toxicity.fit_toxicity(sample.limit(0)).bias == 0


def test_learning_toxicity_holds_little_more_than_the_texts_features():
    draw = np.random.default_rng(3)
    texts = pd.Series([" ".join(f"w{n}" for n in draw.integers(0, 3000, 400)) for _ in range(2000)])
    found = [np.unique(toxicity.features(text, WordHashes())) for text in texts]
    tracemalloc.start()
    known, rows = toxicity._positions(texts, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    every, documents = np.unique(np.concatenate(found), return_counts=True)
    assert np.array_equal(known, every[documents >= 3])
    for own, at in zip(found, rows, strict=True):
        assert np.array_equal(known[at[:-1]], own[np.isin(own, known)]) and at[-1] == len(known)
    assert peak < 2 * 4 * sum(map(len, found)) + (1 << toxicity.COUNTED_BITS) + 8_000_000
