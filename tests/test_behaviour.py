"""Reviewer behaviour and cross-posts against their reference SQL, and two small checks of the profiler."""

import pytest

from lakeward.operators import behaviour, profiling
from lakeward.plans.cleaning import processed_reviews
from lakeward.sources import readers

from .conftest import TEST_SALT, multiset, reference
from .files import HEADER, write_landed


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_behaviour_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{path}/reviews.parquet")
    audit = behaviour.reviewer_behaviour_audit(processed_reviews(raw, TEST_SALT)).collect()
    assert audit and multiset(audit) == multiset(reference(path, behaviour.BEHAVIOUR_AUDIT_SQL))
    posts = behaviour.cross_posted_reviews(raw, TEST_SALT).collect()
    assert posts and multiset(posts) == multiset(reference(path, behaviour.CROSS_POSTED_SQL))


def test_shape_of_a_data_set(spark):
    (shape,) = profiling.profile_shape(spark.createDataFrame([(1, "a"), (None, "b")], "n bigint, t string")).collect()
    assert tuple(shape) == (2, 2, ["n", "t"], ["bigint", "string"])


def test_inferred_types_of_landed_files(spark, tmp_dir):
    # One record made up for the test.
    write_landed(tmp_dir, {"a/x.csv": ("2012-11-01", [HEADER, "7,B1,U1,Ann,1,2,4,1300000000,Good,Text"])})
    found = readers.csv_scan_inferred(spark, tmp_dir)
    assert dict(found.dtypes)["Id"] == "int" and dict(found.dtypes)["Text"] == "string"
    assert found.first().Time == 1300000000 and found.count() == 1
