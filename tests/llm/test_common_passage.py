"""Documents that share only a passage are not compared, and near copies are not listed again and again."""

from __future__ import annotations

from skein.llm import jaccard


def test_documents_with_a_common_passage_are_not_compared(spark, monkeypatch):
    # Made-up words: 20 that all documents share, then 6 of each one's own; the last repeats the one before, but for its last word.
    passage = [f"common{i}" for i in range(20)]
    texts = [" ".join(passage + [f"own{i}x{j}" for j in range(6)]) for i in range(60)]
    texts.append(texts[-1].rsplit(" ", 1)[0] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compared, counts = jaccard.compared, []

    def counted(pairs, sets, percent, measure):
        if not measure:
            counts.append(pairs.count())
        return compared(pairs, sets, percent, measure)

    monkeypatch.setattr(jaccard, "compared", counted)
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs).collect()}
    assert found == {i: min(i, 59) for i in range(61)}
    assert sum(counts) <= 60


def test_lists_of_the_same_documents_are_kept_once(spark, monkeypatch):
    # Made-up words: 30 texts differ in their last word only, so they have hundreds of lists in common.
    texts = [" ".join([f"word{j}" for j in range(400)] + [f"end{i}"]) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    connected, sizes = jaccard._connected, []

    def counted(members, links):
        sizes.append(members.count())
        return connected(members, links)

    monkeypatch.setattr(jaccard, "_connected", counted)
    assert {r.component_id for r in jaccard.similar_documents(docs).collect()} == {0}
    assert sizes[0] == 30


def test_the_shortest_of_equal_lists_stays(spark):
    lists = {5: [1, 2, 3], 6: [1, 2], 7: [1, 2, 3], 8: [1, 2], 9: [4], 10: [1, 3], 11: [1, 4, 3], 12: [5, 5]}
    members = spark.createDataFrame([(node, shingle, 9) for shingle, nodes in lists.items() for node in nodes], "node long, shingle long, n long")
    found = jaccard.different_lists(members).collect()
    assert sorted((r.shingle, r.node) for r in found) == sorted((s, node) for s in (5, 6, 10, 11) for node in lists[s])
