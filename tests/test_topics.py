"""Topic inference: settled weights for texts of any length, and topics that depend on the texts only."""

import numpy as np

from catalogflow.operators import learning, topics


def test_inferred_weights_are_settled():
    rng = np.random.default_rng(3)
    chances, prior = rng.dirichlet(np.full(60, 0.2), 5) + 1e-9, np.full(5, 0.1)
    lengths = np.array([3, 0, 60, 1, *rng.integers(1, 20, 1500)])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    words = np.concatenate([rng.permutation(60)[:n] for n in lengths])
    counts = rng.integers(1, 5, len(words)).astype(float)
    counts[3:63] *= 5000  # one very long text
    weights = topics.infer(starts, words, counts, chances, prior)
    assert np.allclose(weights[:, 1], prior)
    assert np.allclose(weights.sum(0), np.diff(np.concatenate([[0], np.cumsum(counts)])[starts]) + prior.sum(), rtol=1e-5)
    for i in range(len(lengths)):  # a further step by the plain formula changes nothing
        own = slice(starts[i], starts[i + 1])
        shares = topics.exp_digamma(weights[:, i])
        again = shares * (chances[:, words[own]] @ (counts[own] / (shares @ chances[:, words[own]]))) + prior
        assert np.abs(again - weights[:, i]).mean() <= max(2 * topics.TOLERANCE, 1e-6 * counts[own].sum())


def test_topics_do_not_depend_on_partitions(spark):
    # made-up descriptions; no two words are equally frequent
    pools = [["river", "rainfall", "canal", "flood"], ["school", "teacher", "pupil", "exam"]]
    kept = [[w for j, w in enumerate(pools[i % 2]) if not j or i // 2 % (j + 2 + i % 2 * 5)] for i in range(301)]
    rows = [(f"d{i}", " ".join(words)) for i, words in enumerate(kept)]
    table = spark.createDataFrame(rows, "dataset_id string, description string")
    one, many = (
        {r.dataset_id: r for r in learning.description_topics(table.repartition(n), k=2, max_iter=5).collect()} for n in (1, 5)
    )
    assert len(one) == len(rows) and one.keys() == many.keys()
    assert all(one[d].topic == many[d].topic and abs(one[d].weight - many[d].weight) < 1e-3 for d in one)
