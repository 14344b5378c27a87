import numpy as np
import pytest

from ratinglab.operators import joins

from .conftest import canonical, spark_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_plain_join_with_a_hot_key(spark, how):
    # Half of the fact rows share one key; some keys are missing from the dimension.
    fact_rows = [("hot", i) for i in range(400)] + [("k%d" % (i % 50), i) for i in range(400)] + [(None, 1)]
    fact = spark.createDataFrame(fact_rows, "key string, v int")
    dim = spark.createDataFrame([("hot", "H")] + [("k%d" % i, "K%d" % i) for i in range(0, 50, 2)], "key string, label string")
    hot = joins.hot_keys(fact, ["key"]).collect()
    assert [r.key for r in hot] == ["hot"] and hot[0]._salts > 1
    got = joins.skew_join(fact, dim, "key", how)
    want = fact.join(dim, "key", how)
    assert got.columns == want.columns
    assert canonical(spark_rows(got), got.columns) == canonical(spark_rows(want), want.columns)


def brute_force_top_k(q_ids, q_vecs, excluded, idx, ids, vecs, k):
    out = {}
    for qi, qv, ex in zip(q_ids, q_vecs, excluded):
        best = {}
        for i, b, v in zip(idx, ids, vecs):
            if b in ex:
                continue
            s = float(np.dot(qv, v))
            if b not in best or s > best[b][0] or (s == best[b][0] and i < best[b][1]):
                best[b] = (s, i)
        ranked = sorted(best.items(), key=lambda kv: (-kv[1][0], kv[0]))[:k]
        out[qi] = [(b, i, s) for b, (s, i) in ranked]
    return out
