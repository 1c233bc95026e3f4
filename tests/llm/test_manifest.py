"""The dataset manifest against a plain hash tree, on rows made up for the test."""

import hashlib

import pytest

from tidemark.llm import manifest

SCHEMA = "id bigint, lang string, text string, found string, tree int, place int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([h(*last[i : i + 2]) for i in range(0, len(last), 2)])
    return levels


def siblings(levels, place):
    out = []
    for level in levels[:-1]:
        beside = place ^ 1
        out.append((beside < place, level[beside] if beside < len(level) else ""))
        place //= 2
    return out


def plain_manifest(rows):
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees, places = {}, {}
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, h(*map(field, r[:3]))))
        trees[lang] = levels_over([h(*map(field, r[:3])) for r in own])
        places.update({(id(r)): i for i, r in enumerate(own)})
    top = levels_over([trees[lang][-1][0] for lang in langs])
    out = []
    for r in rows:
        path = siblings(trees[r[1]], places[id(r)]) + siblings(top, langs.index(r[1]))
        node = h(field(r[0]), field(r[1]), field(r[3]))
        for left, beside in path:
            node = h(beside, node) if left else h(node, beside)
        root = top[-1][0]
        out.append((
            r[0], h(*map(field, r[:3])), trees[r[1]][-1][0], root, h(*(beside for _, beside in path)), node, node == root
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [2, manifest.LEVELS])
def test_manifest_equals_a_plain_tree(spark, levels):
    rows = [(i, ["en", "fr", "é", None][i % 7 % 4], f"text ü {i}", f"text ü {i}" if i % 5 else "changed", 1, 2) for i in range(150)]
    rows += [(None, "en", "x", "x", 1, 2), (7, "en", None, None, 1, 2), (7, "en", "", "", 1, 2), (900, "", "alone", None, 1, 2)]
    found = manifest.manifest(
        spark.createDataFrame(rows, SCHEMA), "id", "lang", ["id", "lang", "text"], {"text": "found"}, levels
    )
    assert found.columns[0] == "id"
    assert sorted(map(tuple, found.collect()), key=str) == plain_manifest(rows)


def test_versions_share_untouched_nodes():
    root, height = manifest.build([h(str(i)) for i in range(11)])
    version = manifest.with_leaf(root, height, 5, h("new"))
    assert version.digest == levels_over([h("new") if i == 5 else h(str(i)) for i in range(11)])[-1][0]
    assert root.digest == levels_over([h(str(i)) for i in range(11)])[-1][0]

    def nodes(node):
        return {id(node)}.union(*map(nodes, node.children))

    assert len(nodes(version) - nodes(root)) == height + 1


def test_one_row_and_no_rows(spark):
    fields = ["id", "text"]
    one = manifest.manifest(spark.createDataFrame([(1, None, "a", "a", 1, 2)], SCHEMA), "id", "lang", fields).first()
    assert (one.leaf, one.leaf, one.proof_sha256, one.verified) == (one.subroot, one.root, h(), True)
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), "id", "lang", fields).isEmpty()
