import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowsmith.llm.packing import pack, pack_documents

SCHEMA = "doc_id long, text string, id string, length string"


@pytest.mark.parametrize("lengths", [[], [1], [2048], [1] * 5000, [1025] * 7, np.random.default_rng(1).integers(1, 2049, 4000), np.random.default_rng(2).integers(1, 500, 3000)])
def test_sequences_are_gapless_and_few(lengths):
    lengths = np.array(lengths, dtype=np.int64)
    sequence, offset = pack(lengths)
    ends = defaultdict(int)
    for i in np.lexsort((offset, sequence)):
        assert offset[i] == ends[sequence[i]]
        ends[sequence[i]] += lengths[i]
    assert max(ends.values(), default=0) <= 2048
    least = max(-(-lengths.sum() // 2048), (lengths > 1024).sum())
    assert len(ends) <= 1.01 * least + 1


@pytest.mark.parametrize("share", [100_000, 10])
def test_pieces_give_back_the_ids(spark, share):
    """Odd texts, also special token names and a very long run of blanks, against the reference tokenizer file."""
    texts = [None, "", " ", "one", "é ß 漢字 🙂 \x00 \n\n  tabs\t", "<|endoftext|> it's 12345", "word " * 2047, "word " * 2048, "a b c " * 3000, "!?" * 9000, "a" + " " * 2_000_000 + "b"]
    texts += [f"text {i} " * (i * 7 % 300) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    rows = pack_documents(docs, share_pieces=share).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 2048)))
        assert all(r["length"] == 2048 for r in own[1:])
        at = 0
        for r in own:
            assert r["start"] == at
            assert r["ids_crc32"] == zlib.crc32(ids[at: at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for used in places.values():
        at = 0
        for offset, length in sorted(used):
            assert offset == at
            at += length
        assert at <= 2048


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
