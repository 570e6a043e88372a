"""SimHash groups, MinHash fingerprints and license places against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from arrivals_mart.llm import components, licenses, minhash, simhash, stages
from arrivals_mart.llm.license_texts import TEMPLATES


def brute_groups(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame([*links, (None, 1)], "x long, y long"), "x", "y")
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == brute_groups(nodes, links)


@pytest.mark.parametrize("most,block", [(4, 20_000), (4, 12), (1, 20_000)])
def test_linked_fingerprints_form_the_groups_of_all_pairs(spark, most, block):
    draw = random.Random(most + block)
    centres = [draw.getrandbits(64) for _ in range(12)]
    prints = {0}
    for c in centres:  # each centre with copies at 1 to 9 flipped bits
        prints |= {c} | {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 9))) for _ in range(25)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    links = [tuple(r) for r in simhash.link_fingerprints(rows, most, block).collect()]
    pairs = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= most]
    assert set(map(frozenset, links)) <= set(map(frozenset, pairs))
    assert brute_groups(signed, links) == brute_groups(signed, pairs)


def test_near_duplicates_and_their_stage_on_odd_rows(spark, odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 6: 6, 7: 7, 8: 7}
    kept = stages.keep_one_of_each_group(spark, odd_docs, "")
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 2, 6, 7]
    assert simhash.near_duplicates(no_docs).count() == 0
    assert stages.keep_one_of_each_group(spark, no_docs, "").count() == 0


def test_texts_that_share_or_lack_an_id_are_judged_each_on_its_own(spark):
    texts = ["alpha beta gamma delta epsilon zeta", "one two three four five six seven", "red green blue black white grey"]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[0]), (3, None)]
    kept = stages.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[3], rows[6]], key=str)


def test_fingerprints_of_edits(spark, odd_docs, no_docs):
    rows = minhash.fingerprint_edits(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert len({r.fingerprint for r in rows if r.doc_id in (2, 3, 4)}) == 1
    assert minhash.fingerprint_edits(no_docs).count() == 0
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(20)]
    texts[8] = texts[7]
    for r in minhash.fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text, following = texts[r.doc_id], texts[(r.doc_id + 1) % 20]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (text.split(), edited.split())]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(r.near_edited - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.2
        assert r.near_next == 1 if r.doc_id == 7 else r.near_next < 0.1


def test_license_places(spark, odd_docs, no_docs):
    mit = TEMPLATES["MIT"]
    changed = mit.replace("free of charge", "at no cost at all").replace("modify, merge", "modify and merge")
    texts = [f"Intro text. {changed} More text.", "Released under the MIT License. é", "the license of the software", None]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in found] == [(0, "MIT"), (1, "MIT notice")]
    assert texts[0][found[0].start : found[0].end] == changed.rstrip(".") and 0.9 < found[0].coverage < 1
    assert (found[1].start, found[1].end, found[1].coverage) == (0, 30, 1.0)
    assert licenses.scan_licenses(odd_docs.union(no_docs)).count() == 0
    assert licenses.scan_licenses(no_docs.withColumn("license", F.lit(1))).count() == 0
