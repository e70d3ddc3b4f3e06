"""The manifest against trees built level by level in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from risklake.llm import merkle


def joined(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf the siblings before and after it on each level."""
    level, own, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, at in enumerate(own):
            run = range(at // 3 * 3, min(at // 3 * 3 + 3, len(level)))
            proofs[leaf].append(("".join(level[i] for i in run if i < at), "".join(level[i] for i in run if i > at)))
        level = [joined("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
        own = [at // 3 for at in own]
    return level[0], proofs


def test_log_is_in_postorder_and_read_by_position():
    for count in (1, 2, 3, 4, 9, 10, 28, 80, 81, 82):
        leaves = [joined(str(i)) for i in range(count)]
        root, proofs = plain_tree(leaves)
        log = merkle.append_log(leaves, merkle.levels_above(count))
        assert log[-1] == root
        assert [log[merkle.log_position(0, i, count)] for i in range(count)] == leaves
        for at in range(count):
            assert [(s["left"], s["right"]) for s in merkle.siblings(log, at, count)] == proofs[at]


def test_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, None, "é"), (None, "-", ""), (12, "", "a")], "a bigint, b string, c string")
    assert [r[0] for r in rows.select(merkle.record_digest("a", "b", "c")).collect()] == [
        joined("1:1-2:é"), joined("-1:-0:"), joined("2:120:1:a")]


@pytest.mark.parametrize("largest", [40, 500, merkle.BLOCK ** 2 + 1])  # built in one, two and three rounds
def test_proofs_lead_to_the_root(spark, largest):
    sizes = {None: 5, "": 1, "b": largest, "é": 3, "z": 244}
    rows = [(group, i, joined(f"{group}{i}"), joined(f"{group}{i}" if i % 2 else "lost"), 0)
            for group, size in sizes.items() for i in range(size)]
    rows += [rows[10], (None, None, joined("no id"), joined("no id"), 0)]  # a repeated row, a missing id
    records = spark.createDataFrame(rows, "group string, id bigint, leaf string, received string, root int").repartition(5)

    groups = defaultdict(list)
    for group, number, leaf, received, _ in rows:
        groups[group].append((number is not None, number or 0, leaf, received))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([r[2] for r in sorted(groups[name])]) for name in names]
    root, above = plain_tree([tree[0] for tree in trees])
    expected = []
    for name, (subroot, proofs), rest in zip(names, trees, above):
        for (known, number, leaf, received), proof in zip(sorted(groups[name]), proofs):
            folded = received
            for left, right in proof + rest:
                folded = joined(left + folded + right)
            expected.append((number if known else None, leaf, subroot, root, joined("".join(a + b for a, b in proof + rest)),
                             folded, received == leaf))
    assert sorted(map(tuple, merkle.verify_copies(records).collect()), key=repr) == sorted(expected, key=repr)


def test_no_records_and_one_record(spark):
    none = spark.createDataFrame([], "group string, id bigint, leaf string, received string")
    assert merkle.verify_copies(none).collect() == []
    one = spark.createDataFrame([("a", 1, "x", "x")], none.schema)
    assert [tuple(r) for r in merkle.verify_copies(one).collect()] == [(1, "x", "x", "x", joined(""), "x", True)]
