"""Upload jobs over a small made-up table of files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabwise.functions.timestamps import parse_timestamp_text

# Made-up files: lone CR inside a record, Latin-1 with a byte-order mark, two
# files of one layout with different number types and a shared record.
FILES = {
    1: ("utf-8", b"a,b\r\n1,x\ry\r\n2,z\r\n2,z\r\n"),
    2: ("latin-1", b"\xef\xbb\xbfcity,sales\nZ\xfcrich,3\n"),
    3: (None, b"day,level\n2024-01-02,1\n2024-01-03,NA\n"),
    4: ("UTF-8", b"day,level\n2024-01-03,n/a\n2024-01-04,2.5\n2024-01-04\n"),
    5: ("latin-1", b""),
    6: (None, b"upload_id,n\n7,1\n"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("uploads")
    rows = [(i, enc, bytearray(content)) for i, (enc, content) in FILES.items()]
    spark.createDataFrame(rows, "upload_id bigint, declared_encoding string, content binary").write.parquet(f"{path}/uploads.parquet")
    return str(path)


def test_text_with_a_line_break_is_no_timestamp(spark):
    made = ["2024-01-02", "2024-01-02\n", "1/2/2024\n", "2024-01-02T10:00Z\n", " 2024-01-02 "]
    got = spark.createDataFrame([(t,) for t in made], "t string").select(parse_timestamp_text(F.col("t"))).collect()
    assert [r[0] is not None for r in got] == [True, False, False, False, True]
