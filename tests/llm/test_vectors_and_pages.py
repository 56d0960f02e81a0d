"""Vector and page operators against brute force on small made-up tables."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edgestat.llm import graph, nearest, vector_dedup, warc

VECTORS = "vec_id long, embedding array<float>, label int, row string, cell long, score int, block string"
ODD = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, [float("nan")] + [1.0] * 15, 1), (905, [float("inf")] * 16, 1), (906, [1.0, 2.0], 1)]


def groups(seed: int, n: int, spread: float) -> list[list[float]]:
    """Normal vectors around ten centres."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((10, 16))
    return (centres[rng.integers(0, 10, n)] + spread * rng.standard_normal((n, 16))).astype("f4").tolist()


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2, "y") for r in rows], VECTORS).repartition(3)


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", 7)
    near = groups(1, 150, 0.25)
    rows = [(i, v, None if i % 29 == 0 else i % 2) for i, v in enumerate(near)] + [(200 + i, near[1], 1) for i in range(12)] + ODD
    x = np.array([v for _, v, _ in rows[:162]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([-i - 1 if l is None else l for i, (_, _, l) in enumerate(rows[:162])])
    links = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    component = np.array([r[0] for r in rows[:162]])
    for _ in range(20):
        component = np.minimum(component, np.where(links, component, 10**6).min(1))
    out = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(frame(spark, rows)).collect()}
    assert len(out) == len(rows) and links.sum() > 500
    for i, (number, _, _) in enumerate(rows[:162]):
        assert (out[number].n_links, out[number].component_id, out[number].kept) == (links[i].sum(), component[i], component[i] == number)
    assert all(out[n].n_links == 0 and out[n].kept for n, _, _ in ODD)


def test_search_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "INDEX_BLOCK", 300)
    rows = [(i, v, 0) for i, v in enumerate(groups(2, 1200, 1.0))] + [(2000 + i, [2.0] * 16, 0) for i in range(15)] + ODD
    out = nearest.nearest(frame(spark, rows), F.col("vec_id") % 20 == 0).collect()
    ids = np.array([r[0] for r in rows[:1215]])
    x = np.array([r[1] for r in rows[:1215]])
    found = 0
    for query in ids[ids % 20 == 0]:
        got = sorted((r for r in out if r.query_id == query), key=lambda r: r.rank)
        score = np.sqrt(((x - x[ids == query]) ** 2).sum(1))
        true = [i for i in np.lexsort((ids, score)) if ids[i] != query][:10]
        assert [r.rank for r in got] == list(range(1, 11))
        assert np.allclose([r.score for r in got], [score[ids == r.vec_id][0] for r in got], rtol=1e-14)
        found += len({r.vec_id for r in got} & set(ids[true]))
        if query == 2000:
            assert [r.vec_id for r in got] == list(range(2001, 2011))
    assert found >= 0.9 * 10 * (ids % 20 == 0).sum()


def test_probing_close_neighbours_visits_a_small_share():
    rng = np.random.default_rng(5)
    x = np.repeat(rng.standard_normal((400, 32)), 12, axis=0) + 0.02 * rng.standard_normal((4800, 32))
    codes = nearest.Codes(x, 10)
    block = nearest.Block(codes, pa.table({"vector": list(x), "row": np.arange(4800), "id": np.arange(4800)}), 32)
    visited = [len(nearest._probe(block.bytes, code, codes.radius // len(block.bytes), 4800)) for code in block.stored[::50]]
    assert np.mean(visited) < 0.25 * 4800


def test_equal_vectors_are_counted_without_comparing_them(spark):
    rows = [(i, [1.0, 2.0, 3.0], 1) for i in range(3000)] + [(5000, [1.0, 2.0, 3.1], 1), (5001, [-1.0, 2.0, 3.0], 1), (5002, [1.0, 2.0, 3.0], 2)]
    out = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(frame(spark, rows)).collect()}
    assert all(out[i] == (3000, 0) for i in range(3000)) and out[5000] == (3000, 0) and out[5001] == (0, 5001) and out[5002] == (0, 5002)


def test_cells_hold_about_as_many_strangers_at_any_size():
    rng = np.random.default_rng(6)
    shares, found = [], []
    for rows in (500, 8000):
        tables, directions = vector_dedup.table_sizes(rows)
        x = rng.standard_normal((rows, 64))
        pairs = x[:500] / np.linalg.norm(x[:500], axis=1, keepdims=True)
        side = rng.standard_normal((500, 64))
        side -= (side * pairs).sum(1, keepdims=True) * pairs
        twins = 0.93 * pairs + np.sqrt(1 - 0.93**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
        batch = lambda v: pa.RecordBatch.from_arrays([pa.array(range(len(v))), pa.array(list(v)), pa.array([1] * len(v))], ["node", "vector", "label_hash"])
        cells, near = (np.array(next(vector_dedup._cells(tables, directions)(iter([batch(v)]))).column("cells").to_pylist()) for v in (x, twins))
        found.append((near == cells[:500]).any(1).mean())
        shares.append(np.mean([(cells[i] == cells).any(1).mean() for i in range(100)]))
    assert min(found) > 0.99 and shares[1] < 0.6 * shares[0]


def test_few_vectors_are_all_found(spark):
    out = nearest.nearest(frame(spark, [(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [-1.0, 0.0], 0)]), F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.rank) for r in sorted(out, key=lambda r: r.rank)] == [(1, 1), (2, 2)]


@pytest.mark.parametrize("operator", [vector_dedup.near_duplicate_vectors, lambda v: nearest.nearest(v, F.lit(True))])
def test_empty_vector_tables_stay_empty(spark, operator):
    assert operator(spark.createDataFrame([], VECTORS)).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(260, 199), (199, 230), (5, 5)]
    out = {r.node: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(199, 261)}}


def test_archives_round_trip(spark, tmp_path):
    tricky = "<p>a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n" + "é漢\x00" * 40
    rows = [(i, f"https://example.org/{i} x\n", "same page " * 20) for i in (5, 3, 9)] + [(20, "u", tricky), (21, None, None), (22, "u", ""), (23, "u", "short"), (24, "u", "short"), (25, "u", "long " * 200_000)]
    rows += [(None, "u", "same page " * 20), (30, "u", tricky), (30, "u", tricky)]
    path = str(tmp_path / "archives")
    warc.write_pages(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(2), path)
    found = warc.captures(warc.read_records(spark, path)).collect()
    assert len(found) == len(rows)
    first = {"same page " * 20: 3, tricky: 20}
    seen, responses = Counter(), {r.response.record_id: r.response for r in found}
    assert len(responses) == len(found)
    for r in found:
        page = int(r.metadata.fields["page-id"]) if r.metadata.fields["page-id"] else None
        html = next(h or "" for n, _, h in rows if n == page)
        seen[page] += 1
        assert r.response.http_length == len(html.encode()) and r.response.payload_digest == hashlib.sha256(html.encode()).hexdigest()
        if first.get(html, page) == page:
            assert r.response.type == "response" and r.response.payload == html.encode()
        else:
            assert r.response.type == "revisit" and responses[r.response.refers_to].payload == html.encode()
            assert r.response.refers_to.startswith(f"<urn:page:{first[html]}:")
        assert r.request.concurrent_to == r.response.record_id and " " not in r.request.target_uri
    assert seen == Counter(n for n, _, _ in rows)
