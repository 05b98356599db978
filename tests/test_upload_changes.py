"""New values of uploaded files against a plain comparison of made-up files."""

import datetime as dt
import random
import re

from tabwise.plans.upload_changes import check_new_uploads

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
# made-up field values: spellings that differ in case and spaces, odd numbers, missing markers
VALUES = ["red", "Red", "red ", "blue", "7", "-3.5", "+4e2", ".5", "12.", "0x1F", "NA", "", "1 000"]


def _files(n: int) -> dict[int, tuple[dt.datetime, list[str], list[list[str]]]]:
    draw = random.Random(11)
    files = {}
    for i in range(n):
        header = ["date", "colour", "size"] if i % 5 else ["Date", "colour", "size"]
        rows = [[f"2024-01-{1 + draw.randrange(28):02}", draw.choice(VALUES), str(draw.randrange(-5 - i, 5 + i))] for _ in range(6)]
        files[i + 1] = (dt.datetime(2024, 1, 1 + draw.randrange(9)), header, rows + rows[:1])
    return files


def _expected(files) -> set[tuple]:
    out, past = set(), {}
    for upload_id, (_, header, rows) in sorted(files.items(), key=lambda f: (f[1][0], f[0])):
        seen = past.setdefault(tuple(header), [])
        distinct = {tuple(r) for r in rows}
        for c in (1, 2) if seen else ():
            values, old = ([r[c] for r in group if r[c] not in ("NA", "")] for group in (distinct, seen))
            numbers = [float(v) for v in old if NUMBER.fullmatch(v)]
            low, high = (min(numbers), max(numbers)) if numbers else (float("inf"), float("-inf"))
            beyond = sum(not low <= float(v) <= high for v in values if NUMBER.fullmatch(v))
            out.add((upload_id, c + 1, header[c], len(values), beyond, sum(not NUMBER.fullmatch(v) and v not in old for v in values)))
        seen += distinct
    return out


def test_new_values_of_later_files(spark, tmp_path):
    files = _files(24)
    text = lambda header, rows: "\n".join(",".join(r) for r in [header, *rows]).encode()
    rows = [(i, None, at, bytearray(text(header, body))) for i, (at, header, body) in files.items()]
    rows.append((99, None, dt.datetime(2024, 1, 1), bytearray(b"")))  # rejected
    schema = "upload_id bigint, declared_encoding string, uploaded_at timestamp_ntz, content binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/uploads.parquet")
    got = check_new_uploads(spark, str(tmp_path))
    assert got.columns == ["upload_id", "column_no", "column_name", "n_values", "n_out_of_range", "n_unseen"]
    assert {tuple(r) for r in got.collect()} == _expected(files) and got.count() == len(_expected(files))
