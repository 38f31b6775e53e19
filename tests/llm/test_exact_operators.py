"""Operators with one right answer, against brute force, a library or an exact round trip."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchframe.llm import near_duplicates, token_counts, url_filter, vector_search, warc_archive
from matchframe.llm.components import connected_components
from matchframe.llm.tables import stored
from matchframe.llm.textarrays import hash_word
from matchframe.storage import run_folder


def test_urls_get_the_longest_fitting_rule(spark):
    urls = ["http://a.NET/x", "http://b.example.net/en/1?q", "https://example.net/en", "ftp://net",
            "http://example.com/de/#x", "http://notexample.com/de/", "http://m.org/fr/a://b",
            "http://internet/", "no host", "", None, "http://a.NET/x", "http://net:80/"]
    pages = spark.createDataFrame([(n, url, "old") for n, url in enumerate(urls)],
                                  "page_id long, url string, host string")

    def judged(url):
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [rule for rule in url_filter.RULES
                if ("." + host).endswith("." + rule.host) and path.startswith(rule.path)]
        best = max(fits, key=lambda rule: len(rule.host + rule.path), default=None)
        return host, path, best and best.host + best.path, best.verdict if best else "allow"

    rows = url_filter.judge_urls(pages).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        n: judged(url) for n, url in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0)).isEmpty()


def test_filter_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).selectExpr("cast(id as string) as key")
    listed = universe.where("cast(key as int) % 7 = 0")
    member = url_filter.contains(spark, url_filter.build_cascade(listed, universe))
    found = universe.where(member(universe["key"])).collect()
    assert {int(row.key) for row in found} == set(range(0, 5000, 7))


def test_archive_gives_back_every_page(spark):
    bodies = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "é" * 70_000, "<p>one</p>"]
    pages = spark.createDataFrame([(n, f"http://h/{n}\r\nX: y", body)
                                   for n, body in enumerate(bodies)],
                                  "page_id long, url string, html string")
    folder = run_folder(spark, "archive_test")
    warc_archive.write_archive(pages, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    for row in warc_archive.read_archive(spark, folder).collect():
        body = (bodies[row.key] or "").encode()
        first = min(n for n, other in enumerate(bodies) if (other or "").encode() == body)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert bytes(row.payload) == body and f"sha1:{digest}\r\n" in row.header
        assert ("WARC-Type: response" in row.header) == (first == row.key)
        own = body if first == row.key else b""
        assert bytes(row.record) == row.header.encode() + own + b"\r\n\r\n"
        assert f"Content-Length: {len(own)}\r\n\r\n" in row.header
        assert row.header.count("\r\nX: y") == 0


def test_token_counts_equal_the_library_in_any_chunking(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, definition = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    random.seed(11)
    pieces = ["the", " ", "  ", "\n", "'s", "ing", "12", "é", "中文", "<|endoftext|>", "--", "🙂", "Ab"]
    texts = ["".join(random.choices(pieces, k=random.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "x" * 5000, "word " * 4000]
    rows = spark.createDataFrame([(n, text, 0) for n, text in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int")
    for chunk in (3, 1 << 15):
        counted = token_counts.count_tokens(rows, definition, chunk_chars=chunk).collect()
        assert [(r.n_bytes, r.n_tokens) for r in sorted(counted, key=lambda r: r.doc_id)] == [
            (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
            for t in texts]


def test_vector_search_finds_the_nearest(spark):
    points = np.random.default_rng(3).standard_normal((1200, 12)).astype(np.float32)
    points[700:1000] = points[700]
    rows = [(n, [float(x) for x in point]) for n, point in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    index = vector_search.build_index(table, "vec_id", "embedding", shard_rows=300)
    found = vector_search.search_index(index, table.where("vec_id % 100 = 0"), "vec_id",
                                       "embedding").collect()
    hits = 0
    for query in range(0, 1200, 100):
        gaps = np.sqrt(((points.astype(float) - points[query]) ** 2).sum(1))
        gaps[query] = np.inf
        best = np.lexsort((np.arange(1200), gaps))[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert all(abs(score - gaps[near]) < 1e-9 for _, near, score in own)
        hits += len(set(best) & {near for _, near, _ in own})
    assert hits >= 0.9 * 120 and len(found) == 120


def test_vector_search_broadcasts_no_copies_of_the_queries(spark):
    rng = np.random.default_rng(3)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 8)))],
                                  "vec_id long, embedding array<float>")
    index = stored(vector_search.build_index(table, "vec_id", "embedding", shard_rows=100), "vector_index")
    found = vector_search.search_index(index, table.where("vec_id % 100 = 0"), "vec_id", "embedding")
    assert found.count() == 40
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_are_labelled_by_their_smallest_node(spark):
    chain = [(n, n + 1) for n in range(10, 30)] + [(50, 40), (40, 45), (45, 45), (40, 50)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: 10 for n in range(10, 31)} | {
        n: 40 for n in (40, 45, 50)}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    random.seed(size)
    names = [f"w{n}" for n in range(200)]
    texts = []
    for _ in range(40):
        base = random.choices(names, k=random.choice([1, 3, 5, 12, 40, 150, 400]))
        for _ in range(random.choice([1, 3, 8])):
            changed = list(base)
            for _ in range(random.choice([0, 1, 1, 2])):
                changed[random.randrange(len(changed))] = random.choice(names)
            texts.append(" ".join(changed).upper() if random.random() < 0.2 else " ".join(changed))
    texts += [None, "", " \n"]
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[n:n + size]) for n in range(len(own) - size + 1)}
                    or ({tuple(own)} if own else set()))
    component = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and 100 * len(left & right) >= percent * len(left | right):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)],
                                 "doc_id long, text string, size string")
    found = near_duplicates.near_duplicates(rows, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        n: (len(own), component[n]) for n, own in enumerate(sets)}
    crowded = near_duplicates.near_duplicates(rows, size, percent, filter_bytes=8).collect()
    assert sorted(crowded) == sorted(found)
    assert near_duplicates.near_duplicates(rows.limit(0)).isEmpty()


def test_word_hashes_ignore_case_and_neighbours():
    assert hash_word("Word") == hash_word("word") != hash_word("wor")
