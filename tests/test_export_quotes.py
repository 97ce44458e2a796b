"""Export files with awkward quotes and headers, all made up for these tests."""

import csv
import datetime as dt
import io
import random

import pytest

from quarry.sources import exports as X

AT = dt.datetime(2020, 1, 1)


def records(spark, files: dict[str, str], names=None, chunk=2) -> list[tuple]:
    rows = [(name, i + 1, AT + dt.timedelta(days=day), line)
            for day, (name, text) in enumerate(files.items()) for i, line in enumerate(text.split("\n"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp_ntz, line string")
    names = names or X.header_names(lines)
    found = X.export_records(lines, names, chunk).orderBy("file_name", "line_no")
    return [tuple(r) for r in found.select("file_name", "line_no", "n_fields", "n_columns", *names).collect()]


def test_stray_quote_is_text(spark):
    text = 'id,note,flag\n1,"a\nb",0\n2,5" pipe,1\n3,"x"y,0\n4,z,1'
    assert records(spark, {"f": text}) == [
        ("f", 2, 3, 3, "1", "a\nb", "0"), ("f", 4, 3, 3, "2", '5" pipe', "1"), ("f", 5, 3, 3, "3", "xy", "0"),
        ("f", 6, 3, 3, "4", "z", "1")]


def test_very_many_doubled_quotes_and_fields(spark):
    text = "id,note\n1,\"" + '""' * 100_000 + '"\n2,' + "," * 100_000
    (_, _, n, _, _, note), (_, _, wide, *_) = records(spark, {"f": text})
    assert (n, note, wide) == (2, '"' * 100_000, 100_002)


def test_each_file_has_its_own_header(spark):
    found = records(spark, {"a": "id,note,flag\n1,x,0", "b": "flag,id\n1,2\n0,3,4", "c": "id,more\n5,y"})
    assert found == [
        ("a", 2, 3, 3, "1", "x", "0", None), ("b", 2, 2, 2, "2", None, "1", None),
        ("b", 3, 3, 2, "3", None, "0", None), ("c", 2, 2, 2, "5", None, None, "y")]


@pytest.mark.parametrize("chunk", [1, 3])
def test_records_equal_those_of_the_csv_module(spark, chunk):
    draw = random.Random(chunk)
    files = {f"{i:03d}": "p,q\n" + "".join(draw.choices('a",\n', k=draw.randint(1, 16))) for i in range(500)}
    want = []
    for name, text in files.items():
        reader = csv.reader(io.StringIO(text, newline=""))
        next(reader)
        want += [(name, len(r), *[(v or None) for v in (r + ["", ""])[:2]]) for r in reader if r]
    assert [(r[0], r[2], *r[4:]) for r in records(spark, files, ["p", "q"], chunk)] == want
