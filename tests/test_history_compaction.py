from pyspark.sql import functions as F

from lakeward.plans import  history
from lakeward.sources import readers

from .conftest import TEST_SALT
from .files import HEADER, write_landed

# Made-up landed files: a review, its unchanged resend, a new vote, and a return to the first values.
OLD, NEW = "1,B1,U1,N1,0,0,5,0,s,t", "1,B1,U1,N1,0,1,5,0,s,t"
FILES = {
    f"{i}.csv": (f"2012-11-0{i}T00:00:00", [HEADER, record, f"{i + 10},B2,U2,N2,0,0,4,0,s,t"])
    for i, record in enumerate([OLD, OLD, NEW, OLD], 1)
}


def test_versions_start_where_values_change(spark, tmp_dir):
    typed = readers.read_landed_csv(spark, write_landed(f"{tmp_dir}/landed", FILES), file_info=True)
    got = history.review_versions(typed, TEST_SALT).filter("Id = 1").orderBy("version").select(
        "version", "HelpfulnessDenominator", F.dayofmonth("valid_from"), F.dayofmonth("valid_to")
    )
    assert [tuple(r) for r in got.collect()] == [(1, 0, 1, 3), (2, 1, 3, 4), (3, 0, 4, None)]
