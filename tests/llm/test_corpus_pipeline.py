"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline
from tests.llm.helpers import prose, table


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c, d, e, f = (prose(i, 60) for i in range(6))
    rows = [(1, a), (None, a), (None, b), (2, c), (2, d), (3, d), (4, e), (4, e), (4, e), (None, f), (None, f), (5, c), (6, None), (None, "")]
    out = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "").collect()
    wanted = [(1, a), (None, b), (2, c), (2, d), (4, e), (None, f), (6, None), (None, "")]
    assert sorted(((r.doc_id, r.text) for r in out), key=str) == sorted(wanted, key=str)
