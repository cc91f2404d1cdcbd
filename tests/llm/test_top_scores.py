"""Exact vector search against all scores, with ties and unusable vectors."""

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.top_scores import top_scores


def test_best_scores_equal_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(300, 8)), 2, axis=0).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, []), (1100, [None] * 8), (1150, [float("nan")] * 8), (1200, [float("inf")] * 8), (None, [1.0] * 8), (1250, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_scores(table, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    want = {}
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        want.update({(q, r): (i, scores[i]) for r, i in enumerate(best, 1)})
    assert got == want
    assert top_scores(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
