from hashlib import sha256

import numpy as np
import pytest

from orderscope.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """(root, siblings of each leaf up to the root)"""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, i in zip(proofs, at):
            start = i - i % 16
            proof.append((level[start:i], level[i + 1 : start + 16]))
        level, at = [h(*level[i : i + 16]) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], proofs


def plain_leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def brute_force(rows, received):
    groups = {}
    for row, other in zip(rows, received):
        groups.setdefault(row[1], []).append((row[0], plain_leaf(row), plain_leaf([*row[:4], other])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for members in groups.values():
        members.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2] != m[1]))
    trees = {n: plain_tree([m[1] for m in groups[n]]) for n in names}
    root, above = plain_tree([trees[n][0] for n in names])
    out = []
    for n, up in zip(names, above):
        subroot, proofs = trees[n]
        for (key, leaf, other), proof in zip(groups[n], proofs):
            node = other
            for left, right in proof + up:
                node = h(*left, node, *right)
            out.append((key, leaf, subroot, root, h(*(s for step in proof + up for side in step for s in side)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [1, 2, 3, 4])
def test_every_node_has_a_place_of_its_own_and_lower_trees_are_in_one_piece(height):
    places = np.concatenate([merkle.level_places(height, level) for level in range(height)])
    assert sorted(places) == list(range(merkle.tree_nodes(height)))
    if height == 4:
        below = np.concatenate([merkle.node_place(4, 2, np.array([5])), merkle.node_place(4, 3, np.arange(80, 96))])
        assert below.tolist() == list(range(below[0], below[0] + 17))


@pytest.mark.parametrize("steps", [1, 3])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, steps):
    monkeypatch.setattr(merkle, "STEPS", steps)
    monkeypatch.setattr(merkle, "SPAN", 16**steps)
    rows = [(i, "hot" if i % 3 else f"s{i % 57}", "en", i, f"Text {i}") for i in range(900)]
    rows += [(2000, None, None, None, None), (2001, None, "", 0, ""), (2002, "", "é", 1, "É"), (None, "ü", "x", 5, "A:-"), (None, "ü", "x", 5, "B"), (7, "ü", "x", 5, "C"), (7, "ü", "x", 5, "C")]
    received = [t.lower() if t and i % 5 == 0 else t for i, (*_, t) in enumerate(rows)]
    df = spark.createDataFrame([(*r, o, "x") for r, o in zip(rows, received)], "doc_id long, source string, lang string, n_chars int, text string, arrived string, leaf string")
    got = sorted(map(tuple, merkle.prove_rows(df, received={"text": "arrived"}).collect()), key=str)
    assert got == brute_force(rows, received)
    assert 0 < sum(not r[-1] for r in got) < 200


def test_single_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a", "en", 1, "x")], "doc_id long, source string, lang string, n_chars int, text string")
    (row,) = merkle.prove_rows(df).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == h("") and row.verified
    assert merkle.prove_rows(df.limit(0)).collect() == []
