"""Spelling variants, license scans and hard negatives against brute force, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeward.llm import hard_negatives, license_scan, spelling_variants
from lakeward.llm.license_scan import Template


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1 :] if len(a) < len(b) else len(a) == len(b) and a[k + 1 :] == b[k + 1 :])


def _variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", _lower(t)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_variants(spark):
    pick = random.Random(3)
    words = ["telephone", "überraschung", "straßenÿÿ", "aaaaaaaa", "notebooks", "banana"]
    often = [*words * 40, *["telephon"] * 4, *["telephons"] * 4, *["telephonss"] * 2, *["telephonsst"] * 2]
    for word in words:
        for _ in range(30):
            k = pick.randrange(len(word))
            often.append(word[:k] + pick.choice(["", "x", word[k] * 2, "é"]) + word[k + 1 :])
    pick.shuffle(often)
    texts = [" ".join(often[k : k + 50]).title() for k in range(0, len(often), 50)]
    texts += [None, "", "123 !", "One-word", *["q" * 30_000] * 2, *["q" * 29_999 + "r"] * 2, *["seldomly×seldomly"] * 2]
    # The extra columns have names that the operator uses itself.
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    found = spelling_variants.spelling_variants(docs)
    assert {tuple(r) for r in found.collect()} == _variants(texts)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_root_is_the_last_of_a_chain(spark):
    counts = {"aaaaaaaaaa": 2, "aaaaaaaaa": 30, "aaaaaaaa": 400, "aaaaaaa": 5000}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    assert {r.root for r in spelling_variants.spelling_variants(docs).collect()} == {"aaaaaaa"}


def test_license_phrases_and_notices(spark):
    notice = next(t.text for t in license_scan.TEMPLATES if t.label == "bsd" and not t.phrase)
    changed = notice.replace("binary forms", "compiled binary forms")
    texts = [
        None, "", "MIT", "mit LICENSE", "x. CC-BY! cc by, CC BY-NC 4.0", "gnu general public license " * 3,
        "the gnu general license", f"é {notice} and more", f"{changed}. Apache License", notice[:60], "MIT K license",
        "word " * 30_000 + "mit license",
    ]
    rows = [*enumerate(texts), (None, texts[3]), (3, texts[3]), (3, texts[4])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, pos int, label string")
    phrases = [t for t in license_scan.TEMPLATES if t.phrase]
    expected = Counter()
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        spans = sorted(
            (k, k + len(p.text.split()), p.label)
            for p in phrases
            for k in range(len(words))
            if words[k : k + len(p.text.split())] == p.text.split()
        )
        expected[i, len(words), tuple(spans)] += 1
    found = license_scan.license_spans(docs).collect()
    assert expected == Counter(
        (r.doc_id, r.n_words, tuple((s.start, s.end, s.label) for s in r.licenses if s.phrase)) for r in found
    )
    notices = {r.doc_id: [(s.start, s.label, s.coverage == 1) for s in r.licenses if not s.phrase] for r in found}
    assert notices[7] == [(1, "bsd", True)]
    assert notices[8] == [(0, "bsd", False)]
    assert not any(v for k, v in notices.items() if k not in (7, 8))
    assert license_scan.license_spans(docs.limit(0)).count() == 0


def test_own_license_templates(spark):
    docs = spark.createDataFrame([(1, "For internal use only, please")], "doc_id bigint, text string")
    own = [Template("internal", "internal use only", phrase=True), Template("long", "some long notice of our own")]
    (row,) = license_scan.license_spans(docs, own).collect()
    assert [(s.start, s.end, s.label) for s in row.licenses] == [(1, 4, "internal")]


@pytest.mark.parametrize("largest", [3, 300, 2**25, 2**30])
def test_packed_products_are_exact(largest):
    draw = np.random.default_rng(1)
    a, c = draw.integers(-largest, largest, (5, 7)), draw.integers(-largest, largest, (11, 7))
    exact = [[sum(int(x) * int(y) for x, y in zip(r, s, strict=True)) for s in c] for r in a]
    assert hard_negatives.packed_products(a, c).tolist() == exact


def _mined(rows):
    good = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    vectors = [(i, label, [math.floor(256 * x) for x in e]) for i, label, e in good]
    found = set()
    for i, label, e in vectors:
        if i % 10 == 0:
            ranked = sorted((-sum(x * y for x, y in zip(e, f, strict=False)), j, m) for j, m, f in vectors if j != i)
            for positive, p, _ in [r for r in ranked if r[2] == label][:5]:
                near = [r for r in ranked if r[2] != label and 30 * -positive <= 100 * -r[0] <= 90 * -positive]
                found |= {(i, p, k, n, -positive, -s) for k, (s, n, _) in enumerate(near[:10], 1)}
    return found


def test_hard_negatives(spark, monkeypatch):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(4, 6))
    rows = [(i, int(i % 7 % 4), (centres[i % 4] + draw.normal(size=6) / 3).tolist()) for i in range(160)]
    # Ties, a short vector, and rows that take no part.
    rows += [(200 + i, 1, rows[3][2]) for i in range(5)] + [(210, 2, rows[3][2]), (211, 0, [1.0, 2.0])]
    rows += [(300, None, rows[0][2]), (310, 1, None), (320, 1, [None] * 6), (330, 1, [math.nan] * 6), (None, 1, rows[0][2]), (340, 1, [math.inf] * 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    table = table.withColumns({"score": F.lit(1), "block": F.lit("x")}).repartition(3)
    anchors = F.col("vec_id") % 10 == 0
    for anchor_block, candidate_block in ((512, 2048), (4, 9)):
        monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", anchor_block)
        monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", candidate_block)
        assert {tuple(r) for r in hard_negatives.hard_negatives(table, anchors).collect()} == _mined(rows)
    assert hard_negatives.hard_negatives(table.limit(0), anchors).count() == 0
