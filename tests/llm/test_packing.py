"""Packing: an exact round trip of every token, and every capacity kept."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from resalelens.llm.packing import best_fit, pack_documents

TEXTS = [(1, "one two three"), (2, None), (3, ""), (4, "word " * 500), (5, "a b. c!" * 40), (5, "a b. c!" * 40), (None, "x y z"), (6, "q " * 128)]


def test_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tok = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 9) for i, t in TEXTS], "doc_id long, text string, length int")
    got = pack_documents(docs, path, capacity=64).collect()
    want = []
    for i, t in TEXTS:
        ids = np.array([*tok.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, k // 64, k, len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64].tobytes())) for k in range(0, len(ids), 64)]
    assert sorted([tuple(r)[:5] for r in got], key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(r.length for r in got) // 64) + 1


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_every_capacity_holds(by):
    lengths = np.random.default_rng(3).integers(1, 101, 2000)
    bins, offsets = best_fit(lengths, 100, documents=4, attention=6000, by=by)
    for b in range(bins.max() + 1):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and ((own.astype(float) ** 2).sum() <= 6000 or len(own) == 1)
        order = np.argsort(offsets[bins == b])
        assert (np.cumsum(own[order]) - own[order] == offsets[bins == b][order]).all()


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
