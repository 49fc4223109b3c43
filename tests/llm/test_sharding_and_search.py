from math import floor

from pagestream.llm import sharding, vector_search


def test_shards_are_even_and_slots_gapless(make_documents, words):
    rows = [(i, words(i % 50)) for i in range(203)] + [(300, None), (300, None), (301, "")]
    found = sharding.hilbert_shards(make_documents(rows)).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 206 and sizes.max() - sizes.min() <= 1 and len(sizes) == 16
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert sharding.hilbert_shards(make_documents([])).count() == 0


def test_sources_with_one_beginning_lie_apart(spark, words):
    rows = [(i, words(20 + i % 30), "en", f"https://www.site{i % 8}.example/") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sharding.hilbert_shards(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    # sources and sizes are both cut up, so a reader of one source skips about half of the shards
    assert found.groupby("source").shard.nunique().mean() <= 8
    assert found.groupby("shard").source.nunique().max() <= 5


def test_hilbert_neighbours_touch(spark):
    cells = spark.range(4096).selectExpr("cast(id div 256 as int) x0", "cast(id div 16 % 16 as int) x1", "cast(id % 16 as int) x2")
    path = sharding.hilbert_index(cells).orderBy("curve").collect()
    assert [r.curve for r in path] == list(range(4096))
    assert all(abs(a.x0 - b.x0) + abs(a.x1 - b.x1) + abs(a.x2 - b.x2) == 1 for a, b in zip(path, path[1:]))


def test_search_equals_brute_force(spark):
    vectors = [(i, [((i * 7 + j * 3) % 11 - 5) / 10 for j in range(6)]) for i in range(150)]
    vectors += [(200, None), (250, [None, 1.0]), (300, [float("nan")] * 6), (350, [float("inf")] * 6), (400, []), (450, [0.5, 0.25])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    weights = vector_search.integer_weights(table, "vec_id", "embedding")
    known = {r.id: r.weights for r in weights.collect()}
    assert set(known) == {*range(150), 400, 450}
    assert known[1] == [floor(256 * x) for x in table.where("vec_id = 1").first().embedding]
    expected = []
    for q in (i for i in known if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(known[q], w)), i) for i, w in known.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    found = vector_search.exact_top_k(weights.where("id % 50 = 0"), weights, 5).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
