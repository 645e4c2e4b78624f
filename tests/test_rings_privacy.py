"""Reviewer rings against a union-find, and re-identification risk and weights against their reference SQL."""

import hashlib

import pytest

from lakeward.operators import marts, privacy, rings
from lakeward.plans.cleaning import processed_reviews

from .conftest import TEST_SALT, multiset, reference

REVIEW = "Id bigint, ProductId string, UserId string, Score int, Time bigint, Text string"


def _rings(rows):
    """Brute force: rings of (Id, UserId, Score, Text) rows."""
    by_text, root = {}, {}
    for id_, user, score, text in rows:
        text = (text or "").strip(" \t\r\n")
        if None not in (id_, user, score) and text:
            by_text.setdefault(text, set()).add(hashlib.sha256((user + TEST_SALT).encode()).hexdigest())

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    shared = {}
    for users in by_text.values():
        if len(users) > 1:
            for user in users:
                shared[user] = shared.get(user, 0) + 1
                a, b = sorted((find(user), find(min(users))))
                root[b] = a
    members = [find(u) for u in shared]
    return multiset([(u, find(u), members.count(find(u)), n) for u, n in shared.items()])


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_rings_equal_brute_force(spark, request, folder):
    raw = spark.read.parquet(f"{request.getfixturevalue(folder)}/reviews.parquet")
    want = _rings(raw.select("Id", "UserId", "Score", "Text").collect())
    assert want and multiset(rings.reviewer_rings(raw, TEST_SALT).collect()) == want


def test_long_chains_and_one_text_of_many(spark):
    # Made-up accounts: 60 in a chain of shared texts, and 40 that all post one text.
    chain = [(k * 2 + s, "B", f"chain{k}", 5, 0, f"text {k + s} ") for k in range(60) for s in (0, 1)]
    crowd = [(1000 + k, "B", f"crowd{k}", 5, 0, "\tsame") for k in range(40)]
    alone = [(2000, "B", "alone", 5, 0, "own"), (2001, "B", "alone", 5, 0, "own"), (2002, "B", None, 5, 0, "same"),
             (2003, "B", "no text", 5, 0, " "), (None, "B", "no id", 5, 0, "same")]
    raw = spark.createDataFrame(chain + crowd + alone, REVIEW)
    got = rings.reviewer_rings(raw, TEST_SALT).collect()
    assert sorted({(r.ring_id, r.ring_size) for r in got}, key=lambda r: r[1])[0][1] == 40 and len(got) == 100
    assert multiset(got) == _rings([(r.Id, r.UserId, r.Score, r.Text) for r in raw.collect()])
    assert rings.reviewer_rings(raw.limit(0), TEST_SALT).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_risk_and_weights_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{path}/reviews.parquet")
    risk = privacy.reidentification_risk(raw).collect()
    assert len(risk) == 5 and multiset(risk) == multiset(reference(path, privacy.REIDENTIFICATION_RISK_SQL))
    want = {r[0]: r[1:] for r in reference(path, marts.HELPFULNESS_WEIGHTS_SQL)}
    got = {r[0]: r[1:] for r in marts.helpfulness_weights(processed_reviews(raw, TEST_SALT)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:3] == want[k][:3] for k in got)
    # Groups without any helpful vote have no weight. Means may be summed in another order.
    weights = [(got[k][3], want[k][3]) for k in got]
    assert all(a == b or abs(a - b) < 1e-12 * b for a, b in weights)


def test_risk_with_missing_values_and_without_reviews(spark):
    # Made-up reviews: two reviewers share product and time, a third is the only one without a product.
    rows = [(1, "B", "u1", 5, 0, ""), (2, "B", "u2", 4, 0, ""), (3, None, "u3", 5, None, ""), (4, "B", None, 1, 9, "")]
    got = {r.facts: r[1:] for r in privacy.reidentification_risk(spark.createDataFrame(rows, REVIEW)).collect()}
    assert got["product"] == (3, 1, 1 / 3) and got["product_date"] == (3, 1, 1 / 3) and got["product_date_score"] == (3, 3, 1.0)
    empty = privacy.reidentification_risk(spark.createDataFrame([], REVIEW)).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, None)] * 5
