"""Header audit, record parsing and the restartable load of delivered CSV lines."""

import tempfile
from collections import Counter


from revcycle import schemas
from revcycle.sources.csv_files import csv_scan, write_csv
from revcycle.sources.raw import publish_views
from tests.conftest import data_dir

PROVIDER_HEADER = ",".join(schemas.PROVIDERS.raw_columns)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _reference_split(line):
    """Plain-Python CSV splitter used as the brute-force reference."""
    fields, cur, quoted, in_quotes, i = [], "", False, False, 0
    while i < len(line):
        ch = line[i]
        if in_quotes:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur += '"'
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                cur += ch
        elif ch == '"':
            in_quotes, quoted, cur = True, True, cur.strip(" ")
        elif ch == ",":
            fields.append(cur if quoted else cur.strip(" "))
            cur, quoted = "", False
        elif not (quoted and ch == " "):
            cur += ch
        i += 1
    fields.append(cur if quoted else cur.strip(" "))
    return [None if f in ("", "NULL", "null", "NaN") else f for f in fields]


def _appended_rows(load, table):
    return Counter(tuple(r) for r in load.appended(table).collect())


def test_published_views_are_readable_by_sql(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/denials.parquet")
    publish_views({"landed_denials": raw})
    assert spark.sql("SELECT count(*) FROM landed_denials").collect()[0][0] == raw.count()


def test_csv_files_keep_every_character(spark):
    # Made-up values that break naive CSV readers.
    values = [None, "", " NULL", "NULL", "Null", "NaN", " a, b ", 'say "hi"', '"', '""', "C:\\new\\", "two\nlines",
              "crlf\r\nend", "\r", "\t", "ü漢😀", ",", "\\\"", "#x", "'"]
    spec = schemas.APPEALS
    rows = [(f"A{i}", v, v, "x", v, None, v) for i, v in enumerate(values)]
    folder = tempfile.mkdtemp(prefix="csv-round-") + "/appeals"
    write_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in spec.raw_columns)).repartition(3), spec, folder)
    back = csv_scan(spark, folder, spec, "2025-01-02 03:04:05")
    empty = lambda v: None if v in ("", "NULL", "null", "NaN") else v
    assert sorted(tuple(r)[:7] for r in back.collect()) == sorted(tuple(map(empty, row)) for row in rows)
    assert back.where("_source_file like 'part-%.csv.gz'").count() == len(values)
