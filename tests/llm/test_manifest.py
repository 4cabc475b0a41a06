"""The Merkle manifest against a plain recomputation of every tree."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from snapflow.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, more: int = 0) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    values = (doc_id, source, lang, n_chars + more if n_chars is not None else None, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str | None, bool]]]]:
    """Root, and for each leaf its siblings (None without one) with whether they stand before it."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((level[i ^ 1] if i ^ 1 < len(level) else None, i % 2 == 1))
        at = [i // 2 for i in at]
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def expected(rows) -> dict:
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    parts = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [tree([leaf_of(r) for r in part]) for part in parts]
    root, upper = tree([t[0] for t in trees])
    out = {}
    for part, (subroot, paths), above in zip(parts, trees, upper):
        for row, path in zip(part, paths):
            path = path + above
            node = leaf_of(row, zlib.crc32(str(row[0]).encode()) % 7 == 0)
            for sibling, before in path:
                node = digest(sibling or "", node) if before else digest(node, sibling or "")
            out[row[0]] = (leaf_of(row), subroot, root, digest(*[s for s, _ in path if s]), node, node == root)
    return out


@pytest.mark.parametrize("sizes", [(1,), (2,), (1, 1, 1), (257, 1, 6), (600, 256, 3, 2, 1)])
def test_proofs_equal_those_of_whole_trees(spark, tmp_path, sizes):
    langs = ["en", None, "é", "", "de"]
    rows = [(1000 * p + 3 * i, None if i == 4 else f"text {i} ü", langs[p], "s" if i % 2 else None,
             None if i % 5 == 0 else i, "other") for p, size in enumerate(sizes) for i in range(size)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.verify_documents(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_repeated_rows_missing_ids_and_long_texts_are_leaves(spark):
    rows = [(1, "a", "en", None, None, None)] * 3 + [(None, "long " * 50_000, None, None, None, None)] * 2 + [(None,) * 6]
    leaves = manifest.document_leaves(spark.createDataFrame(rows, SCHEMA))
    proven = manifest.with_proofs(leaves, "lang", "doc_id")
    checked = proven.select((manifest.folded(proven["leaf"], proven["path"]) == proven["root"]).alias("right"), "root").collect()
    assert len(checked) == 6 and all(r["right"] for r in checked) and len({r["root"] for r in checked}) == 1


def test_an_empty_table_has_no_proofs(spark):
    leaves = manifest.document_leaves(spark.createDataFrame([], SCHEMA))
    assert manifest.with_proofs(leaves, "lang", "doc_id").count() == 0
