"""Manifest proofs against a plain tree built in Python."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pulsekit.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, digest string, item int"


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top of a tree and each node's siblings as (left, right) per level, lowest first."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, range(len(places))):
            place = places[i]
            run = place // 3 * 3
            path.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 3])))
            places[i] = place // 3
        nodes = [H(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain(rows, altered):
    by_source = lambda row: (row[3] is not None, (row[3] or "").encode())
    groups = [sorted(group, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row, row[1]))) for _, group in groupby(sorted(rows, key=by_source), by_source)]
    trees = [tree([leaf(row, row[1]) for row in group]) for group in groups]
    root, tops = tree([top for top, _ in trees]) if trees else (None, [])
    out = []
    for group, (top, paths), above in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            node = leaf(row, altered(row))
            for left, right in path + above:
                node = H(left, node, right)
            out.append((row[0], leaf(row, row[1]), top, root, H(*(x for pair in path + above for x in pair)), node, node == root))
    return sorted(out, key=str)


def make(source, ids):
    return [(i, None if i % 7 == 0 else f"é {i}\n" * (i % 3), "en", source, None if i % 5 == 0 else i, "clash", "clash", 1) for i in ids]


@pytest.mark.parametrize("rows", [
    [], make(None, [1]), make("a", [3]) + make("b", range(1, 5)),
    make("hot", range(2000)) + make(None, range(3000, 3243)) + make("ö", range(4000, 4244)) + make("", [5000]) + [(None, "x", None, "hot", 1, "", "", 1)] * 9,
    [row for s in range(300) for row in make(f"s{s}", [s])],
], ids=["empty", "one document", "small", "hot source, repeated rows", "many sources"])
def test_proofs_equal_a_plain_tree(spark, rows):
    altered = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = manifest.prove(spark, spark.createDataFrame(rows, DOCS), altered).collect()
    want = plain(rows, lambda row: row[1].replace("\n", "") if row[1] and row[0] is not None and row[0] % 2 == 0 else row[1])
    assert sorted(map(tuple, got), key=str) == want
