"""Highest inner products against plain Python, with ties, odd vectors and huge components."""

from math import floor, isfinite

import numpy as np

from clickpath.llm.inner_products import highest_products


def test_products_equal_plain_python(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(150)]  # many ties
    rows += [(500, None), (501, [float("nan")] * 8), (502, [None] * 8), (503, [0.0] * 8), (504, [1.0]), (505, [2.0]), (506, [float("inf")] * 8), (None, [1.0] * 8), (3, rows[3][1])]
    rows += [(600, [1e7] * 8), (601, [-3e7] * 8)]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    found = highest_products(frame, frame.filter("id % 20 = 0 or id in (3, 505)"), nearest=20, block_rows=90, merged=2).collect()
    fit = [(i, [floor(64 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and isfinite(x) for x in v)]
    got = {}
    for r in found:
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for query, own in dict(fit).items():
        if query % 20 == 0 or query in (3, 505):
            scores = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, v in fit if i != query and len(v) == len(own))[:20]
            assert sorted(got.get(query, [])) == [(n, i, -score) for n, (score, i) in enumerate(scores, 1)]
    assert set(got) <= {i for i, _ in fit} and highest_products(frame.limit(0), frame).count() == 0
