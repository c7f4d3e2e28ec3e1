"""The manifest against a tree that is folded node by node."""

import hashlib

from pyspark.sql import functions as F

from pitwall.llm import manifest

COLUMNS = ("doc_id", "source", "text")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of some digests, and for each what stands before and after its ancestors."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                step = "".join(nodes[i] for i in run if i < k), "".join(nodes[i] for i in run if i > k)
                for member in members[k]:
                    paths[member].append(step)
        members = [[m for k in run for m in members[k]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        own = sorted((r[0] is not None, r[0], leaf(r)) for r in groups[name] if r[0] is not None)
        own = sorted((False, 0, leaf(r)) for r in groups[name] if r[0] is None) + own
        trees.append((own, *tree([x for *_, x in own])))
    root, top = tree([subroot for _, subroot, _ in trees])
    return sorted((x, subroot, root, tuple(path + above)) for (own, subroot, paths), above in zip(trees, top)
                  for (*_, x), path in zip(own, paths))


def test_manifest_equals_plain_trees_and_tells_changed_copies(spark):
    # Made-up rows: groups of many sizes, nulls everywhere, repeated rows and ids, a very long text.
    rows = [(i, f"s{i % 7}" if i % 7 else None, f"text {i}") for i in range(60)]
    rows += [(100 + i, "large", "é" * i) for i in range(70)] + [(100, "large", "")] * 3
    rows += [(None, "large", None), (5, None, None), (None, None, None), (7, "", "x" * 300_000), (1, "alone", "a\nb")]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string").withColumns(
        {"tree": F.lit("other"), "place": F.lit(3), "key": F.lit("k"), "root": F.lit(None).cast("string")})
    for levels in (1, 2, 7):
        found = manifest.dataset_manifest(docs, COLUMNS, levels=levels).collect()
        assert sorted((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in found) == expected(rows)
        assert all(r["folded_root"] == r["root"] for r in found)
    changed = F.col("doc_id") % 10 == 3
    copies = docs.withColumn("received", F.struct("doc_id", "source", F.when(changed, F.concat("text", F.lit("?")))
                                                  .otherwise(F.col("text")).alias("text")))
    for r in manifest.dataset_manifest(copies, COLUMNS, received="received").collect():
        assert (r["folded_root"] != r["root"]) == (r["doc_id"] is not None and r["doc_id"] % 10 == 3)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id int, source string, text string")
    only = manifest.dataset_manifest(docs, COLUMNS).collect()
    assert [(r["leaf"], r["subroot"], r["root"], r["path"]) for r in only] == [(leaf((1, None, None)),) * 3 + ([],)]
    assert manifest.dataset_manifest(docs.limit(0), COLUMNS).collect() == []
