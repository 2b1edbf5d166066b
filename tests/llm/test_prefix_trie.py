"""The trie of conversations against one built turn by turn in a dictionary."""

import hashlib
import random
import zlib

import pytest

from resalelens.llm import prefix_trie as P
from resalelens.llm.queries import conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def rebuilt(rows):
    own = {}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    heads = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    return {c: own.get(c - c % 100, [])[:heads[c]] + turns[heads[c]:] for c, turns in own.items()}


def plain_trie(paths):
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    out = set()
    for node, some in members.items():
        below = [v for v in members if v[:len(node)] == node]
        children = [v for v in below if len(v) == len(node) + 1]
        leaves = [v for v in below if not any(w[:len(v)] == v and len(w) > len(v) for w in below)]
        saved = sum((len(members[v]) - 1) * len(v[-1][1]) for v in below if v)
        ends = ",".join(str(c) for c in sorted(some) if len(paths[c]) == len(node))
        out.add((min(some), len(node), min(members[node[:-1]]) if node else None, len(some), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_chats(rng, n):
    """Made-up turns: common openings, copies, null roles, texts and turn numbers, and turns out of order."""
    rows = []
    for c in rng.sample(range(3 * n), n):
        script = random.Random(rng.randint(0, n // 3))
        turns = [(k or None, script.choice(["user", "model", None, ""]), script.choice(["hi", "hello é", "", None, "yes " * 9])) for k in range(script.randint(1, 7))]
        if rng.random() < 0.3:
            turns.append((9, "user", str(c)))
        rows += [(c, *t, "x") for t in rng.sample(turns, len(turns))]
    return rows


def test_rebuilt_conversations_equal_a_plain_trie(spark, tmp_path):
    rows = [*made_up_chats(random.Random(1), 250), (None, 1, "user", "belongs to no chat", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    got = conversation_prefixes(spark, str(tmp_path)).collect()
    want = plain_trie(rebuilt(rows))
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("block_bytes", [1, 300])
def test_small_blocks_equal_a_plain_trie(spark, block_bytes):
    rows = made_up_chats(random.Random(block_bytes), 150)
    chats = {}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        chats.setdefault(c, []).append((role or "", text or ""))
    got = P.prefix_trie(P.turns_in_order(spark.createDataFrame(rows, SCHEMA)), block_bytes=block_bytes).collect()
    want = plain_trie(chats)
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("cut", [1, 2, 5, 1000])
def test_blocks_merge_to_the_same_nodes(cut):
    rng = random.Random(cut)
    paths = sorted({b"".join(rng.choice([b"a", b"b"]) * 16 + (3).to_bytes(4) for _ in range(rng.randint(0, 6))) for _ in range(60)})
    rows = [P.Path(p, rng.randint(1, 3), k, str(k)) for k, p in enumerate(paths)]
    blocks = [rows[k:k + cut] for k in range(0, len(rows), cut)]
    merged = {}
    for before, block, after in zip([None, *blocks], blocks, [*blocks[1:], None]):
        forest = P.Forest(block, P.common_turns(before[-1].turns, block[0].turns) if before else -1,
                          P.common_turns(block[-1].turns, after[0].turns) if after else -1)
        for k, (node, lowest, depth, *sums, ends) in enumerate(forest.rows):
            old = merged.setdefault(node or (cut, lowest, depth), [lowest, depth, 0, 0, 0, 0, None])
            merged[node or (cut, lowest, depth)] = [min(old[0], lowest), depth, *(x + y for x, y in zip(old[2:6], sums)), old[6] or ends]
    whole = P.Forest(rows, -1, -1)
    assert sorted(map(repr, merged.values())) == sorted(repr(r[1:]) for r in whole.rows)


def test_no_conversations(spark):
    assert P.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<string>")).count() == 0
