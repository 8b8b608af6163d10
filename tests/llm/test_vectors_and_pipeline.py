"""Vector groups against brute force, components, and the pipeline from end to end."""

import numpy as np

import corpus_pipeline
from demopanel.llm.components import connected_components
from demopanel.llm.vectors import near_duplicate_vectors, passes_needed


def test_vector_groups_match_brute_force(spark):
    made = np.random.default_rng(4)
    base = made.standard_normal((40, 16))
    near = base[:10].repeat(8, 0) + 0.12 * made.standard_normal((80, 16))
    vectors = [*base, *near, *base[:5], *(3 * base[5:8])]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [(n, None, 0), (n + 1, [], 0), (n + 2, [0.0] * 16, 0), (n + 3, [float("nan")] * 16, 0), (n + 4, [None] * 16, 0),
           (n + 5, rows[0][1], None), (n + 6, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    component = np.arange(n)
    for _ in range(n):
        component = np.minimum(component, np.where(links, component, n).min(1))
    found = {r.vec_id: r for r in near_duplicate_vectors(table, 0.93).collect()}
    assert len(found) == n + len(odd)
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)
    counted = np.array([found[i].n_links for i in range(n)])
    assert (counted == links.sum(1)).all() and links.sum() > 0
    assert all(found[i].component_id == component[i] for i in range(n))
    assert near_duplicate_vectors(table.limit(0), 0.93).count() == 0


def _close_pairs(spark, pairs, others):
    """One label of vectors that share a direction, with pairs (i, i + pairs) at a cosine of 0.932."""
    made = np.random.default_rng(11)
    vectors = made.standard_normal((pairs + others, 64)) + np.eye(64)[0] * 8
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = made.standard_normal((pairs, 64))
    aside -= (aside * vectors[:pairs]).sum(1, keepdims=True) * vectors[:pairs]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near = 0.932 * vectors[:pairs] + (1 - 0.932**2) ** 0.5 * aside
    rows = enumerate(np.concatenate([vectors[:pairs], near, vectors[pairs:]]).tolist())
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<double>, label string")


def test_pairs_just_above_the_limit_are_found_in_a_large_label(spark):
    found = near_duplicate_vectors(_close_pairs(spark, 1000, 28000), 0.93).where("vec_id < 2000").collect()
    assert sum(r.component_id == r.vec_id % 1000 and r.n_links == 1 for r in found) >= 0.98 * 2000


def test_passes_grow_slowly_with_the_label():
    assert passes_needed(2048, 0.0, 0.93, 2048) == 1
    counts = [passes_needed(10**n, 0.5, 0.93, 2048) for n in range(4, 10)]
    assert counts == sorted(counts) and counts[0] < 6 and counts[-1] < 80


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 230)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (9, 8), (8, 9)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 230)]} | {8: 8, 9: 8}
    assert found == expected


def test_pipeline_packs_what_every_stage_keeps(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    # Columns of the caller's own, called like ones that stages might need.
    docs = docs.withColumns({name: docs.doc_id * 2 for name in ("_row", "row_number", "_score", "kept")})
    columns, given = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, given, sf_tiny)
        assert kept.columns == columns and 0 < kept.count() <= given.count()
        assert kept.where("_row <> doc_id * 2 or row_number <> _row or _score <> _row or kept <> _row").count() == 0
        given = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, given, sf_tiny)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in given.select("doc_id").collect()}
