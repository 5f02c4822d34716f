import zlib
from collections import Counter

from pyspark.sql import functions as F

from uptake.llm import sharding as s


def placed(spark, tree, n=20_000):
    return [r[0] for r in spark.range(n).orderBy("id").select(s.shard_of(F.col("id"), tree)).collect()]


def test_a_new_shard_takes_documents_only_into_itself(spark):
    tree = s.site(16)
    for _ in range(3):
        larger = s.grown(tree, 16 if tree.weight == 16 else int(tree.weight))
        before, after = placed(spark, tree), placed(spark, larger)
        moved = [b for a, b in zip(before, after) if a != b]
        assert set(moved) == {int(tree.weight)}
        assert abs(len(moved) / len(after) - 1 / larger.weight) < 0.01
        tree = larger
    assert all(abs(n / 20_000 - 1 / tree.weight) < 0.01 for n in Counter(after).values())


def test_a_changed_weight_moves_documents_only_across_its_subtree(spark):
    def node(name, *children, **more):
        return s.Node(name, children, **more)

    def tree(w):
        right = node("right", node("c", shard=2), node("d", shard=3))
        return node("top", node("left", node("a", shard=0, own_weight=w), node("b", shard=1)), right)

    before, after = placed(spark, tree(1.0)), placed(spark, tree(2.0))
    moves = Counter((a, b) for a, b in zip(before, after) if a != b)
    assert moves and all(b in (0, 1) for _, b in moves)  # into the left region, or within it
    assert abs(after.count(0) / len(after) - 0.4) < 0.02


def test_slots_have_no_gaps(odd_docs, odd_texts, no_docs):
    tree = s.site(3)
    docs = odd_docs.union(odd_docs).union(odd_docs.selectExpr("null doc_id", "* except (doc_id)"))
    rows = s.assign_shards(docs, tree, s.grown(tree, 3)).collect()
    assert len(rows) == 3 * len(odd_texts)
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    for r in rows:
        if r.doc_id is not None:
            data = (odd_texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert s.assign_shards(no_docs, tree, tree).collect() == []
