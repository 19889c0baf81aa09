"""Page and vector operators on small tables, checked against plain versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tripflow.llm import components, storage, url_reputation, vector_links, vector_search, web_archive

VECTORS = "vec_id long, embedding array<float>, label int"


def test_components_agree_with_a_plain_search(spark):
    draw = random.Random(2)
    links = [(draw.randrange(80), draw.randrange(80)) for _ in range(60)] + [(100 + i, 101 + i) for i in range(12)]
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == group


def test_changed_copies_are_compared_with_their_original_first(spark):
    # Copies 0 to 39 each miss one of ten buckets, and only their original, 50, is close enough to them.
    rows = [(bucket, node) for bucket in range(10) for node in [*range(40), 50] if node % 10 != bucket or node == 50]
    nodes = spark.createDataFrame([(n, 0) for _, n in rows[:1]], "node long, sketch long")
    turns = []

    def confirm(pairs):
        turns.append({(r.a, r.b) for r in pairs.collect()})
        return pairs.where("b = 50")

    got = components.group_by_buckets(spark.createDataFrame(rows, "bucket long, node long"), confirm, nodes, "true")
    assert {(r.node, r.component) for r in got.collect()} == {(n, 0) for n in [*range(40), 50]}
    assert turns == [{(n, 50) for n in range(40)}]


def test_small_tables_take_few_files(spark):
    table = storage.written(spark.range(0, 100, 1, 50), "numbers", 100)
    assert table.count() == 100 and len(table.inputFiles()) <= storage.FEWEST_FILES


def test_runs_merge_in_order():
    draw = random.Random(3)
    for k in range(8):
        runs = [sorted(draw.randrange(9) for _ in range(draw.randrange(7))) for _ in range(k)]
        merged = list(web_archive.merge_runs(runs))
        assert merged == sorted(merged, key=lambda m: (runs[m[0]][m[1]], m[0], m[1])) and len(merged) == sum(map(len, runs))


def test_records_are_read_at_their_positions():
    # Made-up payloads: empty, small, and larger than what is unpacked at a time.
    payloads = [b"", b"x", random.Random(1).randbytes(3 * web_archive.WINDOW), b"y" * 100_000, *(b"%d" % i for i in range(500))]
    records = [web_archive.warc_record(i, None, "1970-01-01T00:00:00Z", p, None) for i, p in enumerate(payloads)]
    found = list(web_archive.read_records(b"".join([*records[:2], web_archive.EMPTY_MEMBER, *records[2:]])))
    assert [block.partition(b"\r\n\r\n")[2] for _, block, _, _ in found] == payloads
    assert [size for *_, size in found] == [len(r) for r in records]
    assert found[0][2] == 0 and found[2][2] == sum(map(len, records[:2])) + len(web_archive.EMPTY_MEMBER)


def test_archived_pages_read_back(spark):
    long_page = "<p>é WARC/1.1\r\n\r\n</p>" * 100
    rows = [(1, "http://b.example/x", long_page), (7, "http://a.example/", long_page), (3, "http://a.example/ ü\n", "short"), (4, None, "short"), (5, "no address", None)]
    got = web_archive.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r.url_key, r.captured, r.page_id) for r in got] == sorted((r.url_key, r.captured, r.page_id) for r in got)
    for page_id, _, html in rows:
        row, payload = next(r for r in got if r.page_id == page_id), (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 7) if page_id == 1 else ("response", None))
    assert web_archive.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_urls_are_judged_by_rule_then_reputation(spark):
    rules = [url_reputation.Rule("allow", "com", "/"), url_reputation.Rule("block", "shop.com", "/en/")]
    pages = [(1, "http://Shop.COM/en/a?x"), (2, "https://notshop.com/en/"), (3, "http://bad.example.org"), (4, "http://good.example.org/#f"), (5, None), (6, "nothing")]
    outcomes = [("http://bad.example.org/1", 1)] * 60 + [("http://good.example.org/1", 0)] * 60 + [(f"http://h{i}.example.net/", 0) for i in range(40)] + [(None, None)]
    got = url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "url string, bad int"), rules)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert rows == {1: ("shop.com", "/en/a", "shop.com/en/", "block"), 2: ("notshop.com", "/en/", "com/", "allow"), 3: ("bad.example.org", "", None, "block"),
                    4: ("good.example.org", "/", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow")}
    assert url_reputation.judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "url string, bad int"), rules).count() == 0


def odd_vectors() -> list[tuple]:
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(300, 40)).astype(np.float32)
    rows[20:60] = rows[5]
    rows[60:75] = rows[6] + 0.1 * rng.normal(size=(15, 40))
    return [(i, r.tolist(), 0) for i, r in enumerate(rows)] + [(900, None, 1), (901, [0.0] * 40, 1), (902, [float("nan")] + [1.0] * 39, 1), (903, [None] + [1.0] * 39, 1), (904, [], 1)]


def test_vector_links_agree_with_all_pairs(spark):
    rows = odd_vectors()
    units = np.array([r[1] for r in rows[:300]], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9) & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    for _ in range(20):
        group = np.minimum(group, np.where(links, group, 999).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == {**{i: (links[i].sum(), group[i], group[i] == i) for i in range(300)}, **{i: (0, i, True) for i in range(900, 905)}}


def test_nearest_vectors(spark):
    rows = odd_vectors()
    vectors = np.array([r[1] for r in rows[:300]], float)
    got = vector_search.nearest_neighbours(spark.createDataFrame(rows, VECTORS), "vec_id % 10 = 0", k=5, parts=4).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 300, 10):
        distance = np.sqrt(((vectors - vectors[query])**2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(300), distance))[:5].tolist()
        hits += len(set(best) & {v for v, _ in found[query]})
        assert all(abs(distance[v] - score) < 1e-9 for v, score in found[query])
    assert set(found) == set(range(0, 300, 10)) and hits >= 0.9 * 150
    # Of equal vectors those with the smallest ids are nearest.
    assert [v for v, _ in found[30]] == [5, 20, 21, 22, 23]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert vector_search.nearest_neighbours(empty, "vec_id = 0").count() == 0
    assert vector_links.link_vectors(empty).count() == 0


def test_every_query_gets_all_its_neighbours_from_small_parts(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for k, expected in ((10, 10), (50, 39)):
        found = vector_search.nearest_neighbours(vectors, "vec_id < 5", k=k, visited=0.01).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(5), expected)
