"""Tables that hold vectors of two lengths."""

import numpy as np
from pyspark.sql import functions as F

from edgestat.llm import nearest, vector_dedup


def test_vectors_of_every_length_are_compared(spark):
    x = np.random.default_rng(4).standard_normal((40, 16))
    rows = [(i, v[: 16 if i < 30 else 9].tolist(), 1) for i, v in enumerate(x)]
    rows += [(100 + i, v, label) for i, v, label in rows]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    out = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(vectors).collect()}
    assert out == {i: (1, i % 100) for i, _, _ in rows}
    found = nearest.nearest(vectors, F.col("vec_id") < 100, k=3).collect()
    assert {r.query_id: r.vec_id for r in found if r["rank"] == 1} == {i: 100 + i for i in range(40)} and len(found) == 120
