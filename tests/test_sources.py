import os

import pytest
from pyspark.sql import types as T

from mercato.sources.csv_landing import land_csv_tables, read_csv
from mercato.sources.messages import split_messages

SCHEMA = T.StructType([T.StructField("category_id", T.StringType()), T.StructField("note", T.StringType()),
                       T.StructField("n", T.IntegerType())])


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_with_bom_quoted_newline_and_doubled_quotes(spark, tmp_path):
    # Made-up export: BOM, all-text header, a line break inside quotes, doubled quotes,
    # an empty string and a NULL.
    body = '﻿"category_id","note","n"\n"a","say ""hi""",1\n"b","two\nlines",2\n"c","",3\n"d",,4\n"e",\\N,5\n'
    write(str(tmp_path / "t" / "part.csv"), body)
    rows = {r.category_id: (r.note, r.n) for r in read_csv(spark, str(tmp_path / "t"), SCHEMA).collect()}
    assert rows == {"a": ('say "hi"', 1), "b": ("two\nlines", 2), "c": ("", 3), "d": (None, 4), "e": (None, 5)}


def test_csv_fails_fast_on_malformed_record(spark, tmp_path):
    write(str(tmp_path / "bad" / "part.csv"), '"category_id","note","n"\n"a","x",not_a_number\n')
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "bad"), SCHEMA).collect()


def test_landing_reconciles_counts(spark, tmp_path, monkeypatch):
    import mercato.sources.csv_landing as L
    monkeypatch.setitem(L.SCHEMAS, "tiny", SCHEMA)
    write(str(tmp_path / "csv" / "tiny" / "p.csv"), '"category_id","note","n"\n"a","x\ny",1\n"b","z",2\n')
    rec = land_csv_tables(spark, str(tmp_path / "csv"), str(tmp_path / "bronze"), ["tiny"], "b1").first()
    assert (rec.table_name, rec.source_rows, rec.landed_rows, rec.status) == ("tiny", 2, 2, "exact")
    landed = spark.read.parquet(str(tmp_path / "bronze" / "tiny"))
    assert {"_landed_from", "_landed_batch", "_landed_at"} <= set(landed.columns)


def test_message_split_counts_records_states_and_malformed(spark, tmp_path):
    # Made-up message log with one malformed line.
    lines = [
        '{"type":"SCHEMA","stream":"s1","schema":{}}',
        '{"type":"RECORD","stream":"s1","record":{"category_id":"a","note":"x","n":1,"updated_at":"2020-01-01T00:00:00.000000Z"}}',
        '{"type":"RECORD","stream":"s1","record":{"category_id":"b","note":null,"n":2,"updated_at":"2020-01-03T00:00:00.000000Z"}}',
        '{"type":"STATE","stream":"s1","value":{"updated_at":"2020-01-03T00:00:00.000000Z"}}',
        'this is not json',
    ]
    write(str(tmp_path / "log" / "s1.jsonl"), "\n".join(lines) + "\n")
    schema = T.StructType(SCHEMA.fields + [T.StructField("updated_at", T.TimestampType())])
    rep = split_messages(spark, str(tmp_path / "log"), {"s1": schema}, str(tmp_path / "out")).first()
    assert (rep.records, rep.schemas, rep.malformed) == (2, 1, 1)
    assert rep.bookmark.day == 3
    assert spark.read.parquet(str(tmp_path / "out" / "s1")).count() == 2
    assert spark.read.json(str(tmp_path / "out" / "s1.jsonl")).count() == 2
