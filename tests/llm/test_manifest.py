"""Tests for the manifest, checked against reference Merkle trees built level by level."""

import hashlib
import itertools
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tallywise.llm.manifest import DEFAULT_FIELDS, Manifest
from tallywise.llm.queries import manifest_report
from tallywise.llm.witnesses import Frontier, Shape
from tallywise.plans.bounded import local_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id
from tests.support import load


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's path of (left, right) sibling hashes, one pair per level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for path, position in zip(paths, positions):
            group_start = position - position % arity
            path.append(
                (
                    "".join(nodes[group_start:position]),
                    "".join(nodes[position + 1 : group_start + arity]),
                )
            )
        nodes, positions = [
            sha256_hex(*children) for children in itertools.batched(nodes, arity)
        ], [position // arity for position in positions]
    return nodes[0], paths


def brute_force_manifest(rows, arity=8):
    """Return the expected `doc_id`, `lang`, `position`, `leaf`, `subroot`, `root` and `witness` for each row."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    lang_groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [
        build_merkle_tree(list(map(leaf_of, lang_rows)), arity)
        for lang_rows in lang_groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row[0], row[2], position, leaf_of(row), subroot, root, path + subroot_path)
        for lang_rows, (subroot, paths), subroot_path in zip(
            lang_groups, trees, subroot_paths
        )
        for position, (row, path) in enumerate(zip(lang_rows, paths))
    ]


def compute_root_from_witness(leaf, witness):
    for left, right in witness:
        leaf = sha256_hex(left, leaf, right)
    return leaf


def documents(spark, rows):
    df = local_table(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    )
    conflicting_columns = (
        "tree",
        "digest",
        "position",
        "size",
        "copy",
        "root",
        "witness",
        "odd.name",
    )
    return df.select("*", *(lit("extra").alias(name) for name in conflicting_columns))


def listed(manifest):
    return sorted(
        (
            (*row[:-1], list(map(tuple, row.witness)))
            for row in manifest.witnesses().collect()
        ),
        key=str,
    )


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_incremental_witnesses_match_full_tree_at_every_size(arity):
    for size in range(1, 75):
        leaves = [sha256_hex(str(n)) for n in range(size)]
        root, paths = build_merkle_tree(leaves, arity)
        frontier = Frontier(arity, len(paths[0]))
        witnesses = list(map(frontier.append, leaves))
        assert frontier.seal() == root
        assert [
            [tuple(step.values()) for step in witness] for witness in witnesses
        ] == paths


def test_partial_witness_grows_as_siblings_are_completed():
    frontier = Frontier(arity=2, height=3)
    witness = frontier.append("a")
    snapshots = []
    for leaf in "bcd":
        frontier.append(leaf)
        snapshots.append([step["right"] for step in witness if step["right"]])
    assert snapshots == [["b"], ["b"], ["b", sha256_hex("c", "d")]]


def test_handles_multiple_tiers_edge_case_rows_and_language_skew(spark):
    lang_counts = {
        "en": 83,
        "de": 9,
        "fr": 10,
        "": 1,
        None: 3,
        "É": 27,
        "😀": 2,
        "￮": 1,
    } | dict.fromkeys("abc", 1)
    rows = [
        (n * 7 - 20, "web", lang, n, f"text {n}")
        for lang, count in lang_counts.items()
        for n in range(count)
    ]
    texts = [*EDGE_CASE_TEXTS, "long " * 4_000_000]
    rows += [
        (None if n % 2 else 5, None, "odd", None, text) for n, text in enumerate(texts)
    ]
    rows += [rows[0]] * 40
    manifest = Manifest.build(
        documents(spark, rows).repartition(5), shape=Shape(arity=3, block_height=2)
    )
    expected = brute_force_manifest(rows, 3)
    assert (
        listed(manifest) == sorted(expected, key=str)
        and manifest.root == expected[0][5]
    )


def test_extending_saved_manifest_matches_full_rebuild(spark, tmp_path):
    def make_rows(**ids_by_lang):
        return [
            (n, "web", lang, 1, f"text {n}")
            for lang, doc_ids in ids_by_lang.items()
            for n in doc_ids
        ]

    # Covers appends that add a tier, an insertion, a duplicate, a null id, two unchanged languages and a new one.
    existing_rows = make_rows(
        en=range(16), de=range(0, 22, 2), fr=range(5), it=range(4), es=range(4), pt=[1]
    )
    new_rows = make_rows(en=range(16, 37), de=[9], fr=[3], it=[None], nl=range(6))
    Manifest.build(
        documents(spark, existing_rows), shape=Shape(arity=2, block_height=2)
    ).save(f"{tmp_path}/manifest")
    loaded = Manifest.load(spark, f"{tmp_path}/manifest")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        loaded.save(f"{tmp_path}/manifest")
    assert listed(loaded.extend(documents(spark, new_rows))) == sorted(
        brute_force_manifest(existing_rows + new_rows, 2), key=str
    )


def test_append_does_not_rehash_completed_blocks(spark):
    rows = [(n, "web", "en", 1, "x") for n in range(20)]
    manifest = Manifest.build(documents(spark, []), shape=Shape(block_height=1)).extend(
        documents(spark, rows[:19])
    )
    sentinel_tiers = [
        roots.withColumn("digest", lit("earlier")) for roots in manifest.languages.tiers
    ]
    patched_manifest = replace(
        manifest, languages=replace(manifest.languages, tiers=sentinel_tiers)
    )
    blocks = (
        patched_manifest.extend(documents(spark, rows[19:]))
        .languages.tiers[0]
        .orderBy("position")
        .collect()
    )
    assert [block.digest for block in blocks] == [
        "earlier",
        "earlier",
        sha256_hex(*map(leaf_of, rows[16:])),
    ]
    assert (
        manifest.extend(documents(spark, [])).root
        == brute_force_manifest(rows[:19])[0][5]
    )


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    row = (1, "web", "en", 2, "hi")
    assert listed(Manifest.build(documents(spark, [row]))) == [
        (1, "en", 0, *[leaf_of(row)] * 3, [])
    ]
    empty_manifest = Manifest.build(documents(spark, []))
    assert (
        empty_manifest.root is None
        and empty_manifest.audit(documents(spark, [row])).collect() == []
    )


def test_audit_distinguishes_rows_with_duplicate_ids(spark):
    rows = [
        (doc_id, "web", "en", 1, text)
        for doc_id, text in [(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "e")]
    ]
    # Synthetic test data: a deliberately corrupted copy.
    corrupted = [
        rows[0],
        rows[0],
        (1, "web", "en", 1, "B"),
        rows[2],
        (None, "web", "en", 1, "D"),
        (2, "web", "de", 1, "e"),
    ]
    actual = collect_by_id(
        Manifest.build(documents(spark, rows)).audit(documents(spark, corrupted)),
        "leaf",
    )
    audited = [actual[leaf_of(row)] for row in rows]
    assert [row.verified for row in audited] == [True, False, True, False, False]
    assert (
        audited[1].folded_root
        == compute_root_from_witness(leaf_of(corrupted[2]), audited[1].witness)
        and audited[3].folded_root is None
    )


def test_report_detects_modified_and_missing_documents_in_sample_corpus(spark, medium):
    rows = list(
        load(medium, "documents")[list(DEFAULT_FIELDS)].itertuples(
            index=False, name=None
        )
    )
    # Synthetic test data: a deliberately corrupted copy.
    corrupted = {
        row[0]: (*row[:4], row[4] + "!" * (row[0] % 5 == 0))
        for row in rows
        if row[0] % 7
    }
    actual = collect_by_id(
        manifest_report(documents(spark, rows), documents(spark, corrupted.values()))
    )
    assert len(actual) == len(rows)
    for doc_id, _, _, leaf, subroot, root, witness in brute_force_manifest(rows):
        recomputed_root = (
            compute_root_from_witness(leaf_of(corrupted[doc_id]), witness)
            if doc_id in corrupted
            else None
        )
        proof_digest = sha256_hex(*itertools.chain(*witness))
        assert tuple(actual[doc_id]) == (
            doc_id,
            leaf,
            subroot,
            root,
            proof_digest,
            recomputed_root,
            bool(doc_id % 5 and doc_id % 7),
        )
