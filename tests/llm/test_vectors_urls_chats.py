"""Vector, URL and chat operators against brute force and hand-made cases."""

import datetime as dt
import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import vectors
from ledgerlens.llm.chat import dependency_levels, formatted_chats, linked_tool_calls
from ledgerlens.llm.search import best_candidates, top_inner_products
from ledgerlens.llm.urls import filter_captures


@pytest.mark.parametrize("cell_rows", [40, 4096])
def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(vectors, "CELL_VECTORS", cell_rows)
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 64)
    draw = np.random.default_rng(8)
    base = draw.normal(size=(60, 12))
    points = base[draw.integers(0, 60, 400)] + draw.normal(size=(400, 12)) * draw.choice([0, 0.05, 0.15], (400, 1))
    rows = [(i, p.tolist(), i % 2, "x") for i, p in enumerate(points)]
    rows += [(500, None, 0, ""), (501, [0.0] * 12, 0, ""), (502, [float("nan")] * 12, 0, ""), (503, [1.0, None], 0, ""),
             (504, rows[0][1], None, ""), (505, [1.0, 2.0], 0, ""), (506, [2.0, 4.0], 0, ""), (507, [], 1, "")]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies string"),
        "vec_id", "embedding", "label").collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    same = np.arange(400) % 2
    links = (unit @ unit.T >= 0.98) & (same[:, None] == same) & ~np.eye(400, dtype=bool)
    first = np.arange(400)
    for _ in range(400):
        first = np.minimum(first, np.where(links, first, 999).min(axis=1))
    assert links.sum() > 200 and len(got) == len(rows)
    assert [got[i].n_links for i in range(400)] == links.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(400)] == first.tolist()
    assert all(got[i].kept == (got[i].component_id == i) for i in got)
    assert [got[i].n_links for i in range(500, 508)] == [0, 0, 0, 0, 0, 1, 1, 0]


def test_vectors_with_repeated_and_missing_ids_stay_rows_of_their_own(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (None, [1.0, 0.01]), (None, [0.01, 1.0]), (2, [0.0, 2.0]),
            (None, [-1.0, 0.0]), (None, [-1.0, 0.0]), (None, None), (3, None)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(
        [(*r, "x") for r in rows], "vec_id long, embedding array<double>, label string"), "vec_id", "embedding", "label")
    assert Counter(map(tuple, got.collect())) == Counter([
        (1, 1, 1, True), (1, 2, 1, True), (None, 1, 1, False), (None, 2, 1, False), (2, 2, 1, False),
        (None, 1, None, True), (None, 1, None, True), (None, 0, None, True), (3, 0, 3, True)])


def test_top_inner_products_equal_full_ranking(spark):
    points = np.random.default_rng(3).integers(-9, 9, (300, 10))
    points[100:160] = points[5]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(400, None), (401, [1, None]), (402, [3]), (403, [])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {}
    for r in top_inner_products(table, F.expr("id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in range(0, 300, 20):
        best = sorted((-int(points[q] @ points[i]), i) for i in range(300) if i != q)[:7]
        assert got[q] == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert set(got) == set(range(0, 300, 20))
    assert top_inner_products(table, F.lit(False), k=7).collect() == []
    assert top_inner_products(table.limit(0), F.lit(True), k=7).collect() == []


def test_search_takes_repeated_and_missing_ids_and_large_numbers(spark):
    big = 3_000_000_001
    rows = [(20, [big, 1]), (20, [big, 1]), (None, [big, 1]), (3, [big, 2]), (4, [-big, 0])]
    got = top_inner_products(spark.createDataFrame(rows, "id long, vector array<long>"), F.expr("id = 20"), k=3)
    once = [(20, 1, 3, big * big + 2), (20, 2, 20, big * big + 1), (20, 3, None, big * big + 1)]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [r for r in once for _ in range(2)]


def test_tiles_find_the_best_candidates_of_a_block():
    draw = np.random.default_rng(6)
    points = draw.integers(-9, 9, (3000, 12)) + 40 * np.eye(12, dtype=int)[draw.integers(0, 12, 3000)]
    rows = np.arange(3000)
    found = best_candidates(points[:90], rows[:90], points, rows, rows % 50, 5)
    for q in range(90):
        scores = points @ points[q]
        best = sorted((-scores[i], i % 50, i) for i in rows if i != q)[:5]
        assert found[found["query"] == q]["row"].tolist() == [i for *_, i in best]


def test_captures_meet_the_list_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame(
        [("bad.example", "spam", True, day(5)), ("bad.example", "spam", False, day(10)),
         ("BAD.example", "spam", True, day(20)), ("x.bad.example", "ads", True, day(1)), (None, "ads", True, day(1))],
        "host string, category string, listed boolean, at timestamp")
    cases = [("http://bad.example/a", 4, None), ("http://www.BAD.example:80/", 5, "spam"), ("http://bad.example", 10, None),
             ("https://u@bad.example./?q", 21, "spam"), ("http://a.x.bad.example", 6, "ads"), ("notbad.example", 6, None),
             ("http://notbad.example", 6, None), (None, 6, None), ("", 6, None), ("http://bad.example", None, None)]
    pages = spark.createDataFrame([(i, u, n and day(n), "clash") for i, (u, n, _) in enumerate(cases)],
                                  "page_id long, url string, fetched_at timestamp, host string")
    rows = filter_captures(pages, entries).orderBy("page_id").collect()
    assert [r.category for r in rows] == [c for *_, c in cases]
    assert [r.blocked for r in rows] == [c is not None for *_, c in cases]
    assert all(not r.blocked for r in filter_captures(pages, entries.limit(0)).collect())


def test_captures_with_repeated_and_missing_ids_are_judged_alone(spark):
    day = dt.datetime(2024, 1, 1)
    entries = spark.createDataFrame([("bad.example", "spam", True, day), ("[2001:db8::1]", "ads", True, day)],
                                    "host string, category string, listed boolean, at timestamp")
    urls = {(7, "http://bad.example/"): "spam", (7, "http://good.example/"): None, (None, "http://www.bad.example"): "spam",
            (None, "http://good.example"): None, (8, "http://u@[2001:DB8::1]:80/"): "ads", (9, "http://[2001:db8::2]/"): None}
    pages = spark.createDataFrame([(i, u, day) for i, u in urls], "page_id long, url string, fetched_at timestamp")
    rows = filter_captures(pages, entries).collect()
    assert Counter((r.page_id, r.category) for r in rows) == Counter((i, c) for (i, _), c in urls.items())
    assert "[2001:db8::2]" in {r.host for r in rows}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # A made-up chat, with a circle of calls, an unreadable argument and a repeated identifier.
    call = lambda i, name, args: (i, name, args)
    messages = [
        (1, 0, "hi", None, None),
        (1, 1, "", [call("b", "sum", '{"of": {"result_of": "a"}}'), call("a", "find", '{"n": 2, "q": "é"}')], None),
        (1, 2, '{"z": 1, "a": [2]}', None, "a"), (1, 3, "plain", None, "b"), (1, 4, "late", None, "a"),
        (1, 5, "", [call("c", "sum", '{"of": {"result_of": "d"}}'), call("d", "sum", '{"of": {"result_of": "c"}}'),
                    call("a", "find", '{"q": "again"}'), call(None, "find", "not json"),
                    call("e", "find", '{"n": "two", "x": 1}'), call("f", "else", "{}")], None)]
    kind = "conv_id long, turn long, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False),
                                   ("sum", "of", "number", True)], "name string, parameter string, type string, required boolean")
    found = linked_tool_calls(spark.createDataFrame(messages, kind), tools).orderBy("turn", "position").collect()
    assert [r.call_id for r in found] == ["b", "a", "c", "d", "a", None, "e", "f"]
    assert json.loads(found[4].record)["arguments"] == {"q": "again"}
    rows = {r.call_id: r for r in reversed(found)}
    assert {k: r.level for k, r in rows.items()} == {"a": 0, "b": 1, "c": None, "d": None, "e": 0, "f": 0, None: 0}
    assert rows["a"].valid and rows["b"].valid
    assert rows["e"].problems == ["missing: q", "unknown: x", "wrong type: n"]
    assert rows["f"].problems == ["unknown tool"] and not rows[None].valid
    assert rows["a"].record == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":{"a":[2],"z":1}}'
    assert json.loads(rows["b"].record)["result"] == {"text": "plain"}
    assert linked_tool_calls(spark.createDataFrame([], kind), tools).collect() == []


def _plain_levels(waits):
    needs, levels = {}, {}
    for chat, call, need in waits:
        needs.setdefault((chat, call), set()).add((chat, need))
        needs.setdefault((chat, need), set())
    while ready := [c for c in needs if c not in levels and needs[c] <= levels.keys()]:
        for c in ready:
            levels[c] = max((levels[n] + 1 for n in needs[c]), default=0)
    return {c: levels.get(c) for c in needs}


def test_levels_equal_a_plain_topological_sort(spark):
    # A chain of a thousand calls, circles of one to five with calls that wait for them, and calls that use several results.
    draw = random.Random(4)
    waits = [(1, i, i - 1) for i in range(1, 1000)]
    for n in range(1, 6):
        waits += [(2, 10 * n + i, 10 * n + (i + 1) % n) for i in range(n)] + [(2, 10 * n + 7, 10 * n), (2, 10 * n + 8, 10 * n + 7)]
    waits += [(chat, i, draw.randrange(i)) for chat in range(3, 20) for i in range(1, 25) for _ in range(draw.randrange(3))]
    waits += [(chat, draw.randrange(12), draw.randrange(12)) for chat in range(20, 60) for _ in range(14)]
    found = dependency_levels(spark.createDataFrame(waits, "conv_id long, call long, need long")).collect()
    assert {(r.conv_id, r["call"]): r.level for r in found} == _plain_levels(waits)


def test_identifiers_used_again_keep_every_call(spark):
    # A made-up chat that numbers its calls anew in each turn, with one turn stored twice.
    use = '{"of": {"result_of": "1"}}'
    messages = [(1, 0, None, [("1", "find", '{"q": "x"}'), ("2", "sum", use)], None), (1, 1, "one", None, "1"),
                (1, 2, None, [("1", "sum", use), ("2", "sum", use)], None), (1, 3, "two", None, "1"),
                (1, 4, None, [("1", "find", '{"q": "y"}')], None), (1, 4, None, [("1", "find", '{"q": "y"}')], None),
                (1, 5, "three", None, "1"), (None, 0, None, [("1", "find", '{"q": "z"}')], None), (None, 1, "no", None, "1")]
    kind = "conv_id long, turn long, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    tools = spark.createDataFrame([("find", "q", "string", True)], "name string, parameter string, type string, required boolean")
    rows = linked_tool_calls(spark.createDataFrame(messages, kind), tools).collect()
    got = sorted((r.conv_id or 0, r.turn, r.position, r.level, json.loads(r.record)["result"].get("text") or "") for r in rows)
    assert got == [(0, 0, 0, 0, ""), (1, 0, 0, 0, "one"), (1, 0, 1, 1, ""), (1, 2, 0, 1, "two"), (1, 2, 1, 2, ""),
                   (1, 4, 0, 0, ""), (1, 4, 0, 0, "three")]


def test_chats_are_written_in_order_with_calls_and_results_in_place(spark):
    # A made-up chat with a turn that has no role.
    messages = [(1, 0, "user", "find é", None, None), (1, 1, "assistant", None, [("1", "find", '{"q": "é"}')], None),
                (1, 2, "tool", '{"n": 1}', None, "1"), (1, 3, None, '"quoted"', None, None), (1, 4, "tool", "more", None, "1")]
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    tools = spark.createDataFrame([("find", "q", "string", True)], "name string, parameter string, type string, required boolean")
    rows = formatted_chats(spark.createDataFrame(messages, kind), tools).orderBy("conv_id", "turn", "position").collect()
    assert [r.record for r in rows] == [
        '{"content":"find é","role":"user"}',
        '{"role":"assistant","tool_calls":[{"arguments":{"q":"é"},"id":"1","name":"find"}]}',
        '{"arguments":{"q":"é"},"id":"1","name":"find","result":{"n":1}}',
        r'{"content":"{\"n\": 1}","role":"tool","tool_call_id":"1"}',
        r'{"content":"\"quoted\""}', '{"content":"more","role":"tool","tool_call_id":"1"}']
    assert [r.result_of for r in rows] == [None, None, None, (1, 0), None, (1, 0)]
    assert [r.valid for r in rows] == [None, None, True, None, None, None]
