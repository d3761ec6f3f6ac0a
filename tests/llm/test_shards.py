import zlib
from collections import defaultdict

from rowsmith.llm.shards import assign_slots, shard_documents


def test_shards_are_even_and_places_gapless(spark):
    texts = [None, "", "é" * 500] + [f"t{i} " * (i % 90) for i in range(3000)] + ["same"] * 500
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string").repartition(5)
    places, loads = defaultdict(list), defaultdict(int)
    for r in shard_documents(docs).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        places[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    assert set(places) == set(range(16)) and sum(map(len, places.values())) == len(texts)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(loads.values()) - min(loads.values()) <= 0.01 * max(loads.values())
    assert shard_documents(docs.limit(0)).count() == 0


def test_rebalancing_moves_few_slots():
    sizes = {s: 100 + s % 37 for s in range(4096)}
    first = assign_slots(sizes, 16)
    assert assign_slots(sizes, 16, first) == first
    grown = assign_slots(sizes, 17, first)
    moved = [s for s in sizes if grown[s] != first[s]]
    assert len(moved) < 4096 / 16 and sum(grown[s] != 16 for s in moved) <= 2
    assert set(assign_slots(sizes, 12, first).values()) == set(range(12))
