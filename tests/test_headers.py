"""CSV files whose columns differ, made up for the tests."""

import pytest

from mercato.sources.csv_records import read_records
from mercato.sources.headers import compare_headers, header, load_by_header

COLUMNS = ["id", "city", "note"]


def write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")


def test_columns_are_matched_by_name(spark, tmp_path):
    places = tmp_path / "csv" / "places"
    write(places, "a.csv", '﻿"id","city","note"\n"1","Rio","two\nlines, ""quoted"""\n"2","",\\N\n')
    write(places / "later", "b.csv", "﻿remark,note,id\nx,hello,3\n")
    write(places, "empty.csv", "city,id\n")
    counts = load_by_header(spark, str(tmp_path / "csv"), str(tmp_path / "out"), {"places": COLUMNS})
    landed = spark.read.parquet(str(tmp_path / "out" / "places"))
    assert {tuple(r) for r in landed.collect()} == {("1", "Rio", 'two\nlines, "quoted"'), ("2", "", None), ("3", None, "hello")}
    assert {tuple(r) for r in counts.collect()} == {("places", "id", 3, 3, 3), ("places", "city", 3, 2, 2), ("places", "note", 3, 2, 2)}
    files = {r.file.rsplit("/", 1)[1]: tuple(r)[1:] for r in spark.read.parquet(str(tmp_path / "out" / "files")).drop("table_name").collect()}
    assert files == {"a.csv": (False, [], []), "b.csv": (True, ["city"], ["remark"]), "empty.csv": (True, ["note"], [])}


def test_a_table_without_rows_reports_its_columns(spark, tmp_path):
    write(tmp_path / "csv" / "places", "a.csv", "note,id\n")
    counts = load_by_header(spark, str(tmp_path / "csv"), str(tmp_path / "out"), {"places": COLUMNS})
    assert {tuple(r) for r in counts.collect()} == {("places", c, 0, 0, 0) for c in COLUMNS}


def test_a_repeated_name_is_refused(spark, tmp_path):
    write(tmp_path, "a.csv", "id,city,id\n")
    with pytest.raises(ValueError, match="names columns twice: id"):
        header(spark, str(tmp_path / "a.csv"))


def test_unknown_columns_in_between_are_no_new_order(spark):
    assert compare_headers(spark, {"f": ["id", "x", "note"]}, COLUMNS).first()[1:] == (False, ["city"], ["x"])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_file_is_read_in_parts_wherever_they_begin(spark, tmp_path, end):
    rows = [(str(i), ["Rio", "S\u00e3o \"P\"", "a,\"\n\",\"b", "x\n\n" * 9, '",\n"', "1,\n2,\r\n3"][i % 6], "" if i % 4 else "\n") for i in range(60)]
    lines = [",".join('"{}"'.format(v.replace('"', '""')) for v in row) for row in rows] + ['60,5" pipe,\\N', "", '61,,"z"']
    write(tmp_path, "a.csv", "")
    (tmp_path / "a.csv").write_bytes(end.join(["\ufeff\"id\",\"city\",\"note\"", *lines]).encode())
    expected = sorted([*rows, ("60", '5" pipe', None), ("61", None, "z")])
    for size in (50, 333, 10**6):
        found = read_records(spark, [str(tmp_path / "a.csv")], COLUMNS, part_bytes=size)
        assert sorted(map(tuple, found.collect())) == expected
    assert read_records(spark, [str(tmp_path / "a.csv")], COLUMNS, part_bytes=50).rdd.getNumPartitions() > 20
