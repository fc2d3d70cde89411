"""The catalog feed loader: headers, quoting, validation, quarantine and audit."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lapis.functions.schema import listing_lines_schema
from lapis.sources import catalog_text, incremental, tables

from feed_rules import expected_load

HEADER = "Company,TypeName,Inches,ScreenResolution,Cpu,Ram,Memory,Gpu,OpSys,Weight,Price,Year,Sales"
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)

# Made-up feed lines covering the odd cases of real files.
ODD_LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "Acme,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,2.1kg,500,2020,30"),
    ("a.csv", 3, HEADER),
    ("a.csv", 4, "Acme,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,2.1kg,500,2020,30"),
    ("a.csv", 5, 'Acme,Notebook,15.6,1920x1080,i5,8GB,"256GB, SSD","Q ""Max-Q""",Win,2.1kg,501,2020,3'),
    ("a.csv", 6, "Acme,Notebook,15.6,1920x1080,,8GB,256GB SSD,Onboard,Win,2.1kg,502,2020,3"),
    ("a.csv", 7, "Acme,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,2.1kg,500.5,2020,3"),
    ("a.csv", 8, "Acme,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,2.1kg,,2020,3"),
    ("a.csv", 9, "Acme,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,2.1kg, 500,2020,3"),
    ("a.csv", 10, "Acme,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,500,2020,3"),
    ("a.csv", 11, "Acme,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,2.1kg,500,2020,3,x"),
    ("a.csv", 12, ""),
    ("a.csv", 13, "company,typename,inches,screenresolution,cpu,ram,memory,gpu,opsys,weight,price,year,sales"),
    ("a.csv", 14, "Acme,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,2.1kg,500,99999999999,3"),
    ("a.csv", 15, 'Acme,"Note"book,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,2.1kg,500,2020,3'),
    ("a.csv", 16, "Acme,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,2.1kg,-7,2020,0"),
    ("b.csv", 1, "﻿" + HEADER),
    ("b.csv", 2, HEADER),
    ("b.csv", 3, "Bolt,Gaming,17.3,1920x1080,i7,16GB,1TB HDD,Discrete,Win,3.0kg,2000,2019,25"),
    ("b.csv", 4, "﻿" + HEADER),
]


def _feed(spark, rows):
    data = [(f, n, line, T0) for f, n, line in rows]
    return spark.createDataFrame(data, listing_lines_schema())


def test_odd_lines_follow_the_rules(spark):
    classified = catalog_text.classify_lines(_feed(spark, ODD_LINES))
    got = {(r.source_file, r.line_no): r for r in classified.collect()}
    typed, rejected, header = expected_load(ODD_LINES)
    assert {k for k, r in got.items() if r.outcome == "header"} == set(header)
    assert {k for k, r in got.items() if r.outcome == "rejected"} == set(rejected)
    assert all(got[k].reason for k in rejected)
    valid = {k: r for k, r in got.items() if r.outcome == "valid"}
    assert sorted(valid) == sorted((t[0], t[1]) for t in typed)
    for t in typed:
        r = valid[(t[0], t[1])]
        assert tuple(r[c] for c in catalog_text.TYPED_COLUMNS) == t
    # Quoted comma and doubled quotes, an empty cpu kept as "".
    assert valid[("a.csv", 5)].memory == "256GB, SSD"
    assert valid[("a.csv", 5)].gpu == 'Q "Max-Q"'
    assert valid[("a.csv", 6)].cpu == ""
    # Header repeats are dropped, duplicate data rows kept.
    assert ("a.csv", 2) in valid and ("a.csv", 4) in valid
    # A header spelled otherwise than line 1 is a bad data line.
    assert got[("a.csv", 13)].outcome == "rejected"
    assert got[("b.csv", 2)].outcome == "rejected"
    assert got[("b.csv", 4)].outcome == "header"


def test_empty_first_field_and_very_long_fields(spark):
    # Made-up lines: fields far longer than real ones, the last two without their closing quote.
    rest = ",Notebook,15.6,1920x1080,i5,8GB,256GB SSD,Onboard,Win,2.1kg,500,2020,30"
    long, quotes = "a," * 50_000, '""' * 50_000
    lines = [HEADER, rest, f'"{long}"{rest}', f'"{quotes}"{rest}', f'"{long}{rest}', f'"{quotes}{rest}', "," * 200_000]
    got = catalog_text.classify_lines(_feed(spark, [("a.csv", n, x) for n, x in enumerate(lines, 1)]))
    rows = {r.line_no: r for r in got.collect()}
    assert [rows[n].company for n in (2, 3, 4)] == ["", long, '"' * 50_000]
    assert [rows[n].outcome for n in (5, 6, 7)] == ["rejected"] * 3


def test_whole_feed_matches_plain_python(spark, sf001):
    lines = tables.listing_lines(spark, sf001)
    rows = [(r.source_file, r.line_no, r.line) for r in lines.select("source_file", "line_no", "line").collect()]
    typed, rejected, header = expected_load(rows)
    classified = catalog_text.classify_lines(lines)
    got_typed = [tuple(r) for r in catalog_text.typed_rows(classified).collect()]
    assert sorted(got_typed) == sorted(typed)
    got_rejected = [(r.source_file, r.line_no) for r in catalog_text.quarantine_rows(classified).collect()]
    assert sorted(got_rejected) == sorted(rejected)
    assert len(typed) + len(rejected) + len(header) == len(rows)


def test_audit_accounts_for_every_line(spark, sf001):
    audit = catalog_text.catalog_file_audit(tables.listing_lines(spark, sf001))
    bad = audit.where(
        F.col("header_lines") + F.col("valid_rows") + F.col("rejected_lines") != F.col("total_lines")
    )
    assert bad.count() == 0
    total = audit.agg(F.sum("total_lines")).first()[0]
    assert total == tables.listing_lines(spark, sf001).count()


def test_ingest_writes_catalog_and_quarantine(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = _feed(spark, ODD_LINES)
    typed = catalog_text.ingest(feed, root)
    expected, rejected, _ = expected_load(ODD_LINES)
    assert typed.count() == len(expected)
    assert catalog_text.loaded_quarantine(spark, root).count() == len(rejected)
    # A later load replaces the earlier one for readers.
    smaller = _feed(spark, [r for r in ODD_LINES if r[0] == "b.csv"])
    catalog_text.ingest(smaller, root)
    assert catalog_text.loaded_catalog(spark, root).count() == len(expected_load([r for r in ODD_LINES if r[0] == "b.csv"])[0])


def test_text_files_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for f, _, line in ODD_LINES if f == name) + "\n")
    lines = catalog_text.read_text_feed(spark, root)
    got = sorted((os.path.basename(r.source_file), r.line_no, r.line) for r in lines.collect())
    # A byte order mark at the start of a file is not part of its first line.
    assert got == sorted((f, n, line.removeprefix("\ufeff") if n == 1 else line) for f, n, line in ODD_LINES)


def test_line_numbers_of_files_read_in_splits(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(name, i + 1, f"{name} {i}" + "x" * (i % 90)) for name, n in (("a.csv", 900), ("b.csv", 7)) for i in range(n)]
    _write_files(root, rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = catalog_text.read_text_feed(spark, root)
        assert spark.read.text(root).rdd.getNumPartitions() > 4
        assert sorted((os.path.basename(r.source_file), r.line_no, r.line) for r in got.collect()) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_incremental_runs_load_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    more = [("c.csv", 1, HEADER), ("c.csv", 2, ODD_LINES[1][2])]
    all_rows = ODD_LINES + more
    expected, _, _ = expected_load(all_rows)
    # First only a.csv has landed.
    incremental.load_new_files(_feed(spark, [r for r in all_rows if r[0] == "a.csv"]), root)
    # A run stopped after writing its rows but before committing them.
    stopped = incremental.stage_run(_feed(spark, all_rows), root)
    assert stopped.run_id
    # The restart picks up b.csv and c.csv whole; a rerun finds nothing new.
    assert incremental.load_new_files(_feed(spark, all_rows), root)
    written = sorted(os.walk(root))
    assert incremental.load_new_files(_feed(spark, all_rows), root) is None
    assert sorted(os.walk(root)) == written
    got = [tuple(r) for r in incremental.committed_catalog(spark, root).collect()]
    assert sorted(got) == sorted(expected)
    log = incremental.loaded_files(spark, root)
    assert log.groupBy("source_file").count().where("count > 1").count() == 0


def test_drop_header_lines_keeps_repeated_rows(spark):
    kept = catalog_text.drop_header_lines(_feed(spark, ODD_LINES))
    got = sorted((r.source_file, r.line_no) for r in kept.collect())
    _, _, header = expected_load(ODD_LINES)
    assert got == sorted((f, n) for f, n, _ in ODD_LINES if (f, n) not in set(header))
    # The duplicate data rows a.csv:2 and a.csv:4 are both kept.
    assert ("a.csv", 2) in got and ("a.csv", 4) in got
    # A given header text is dropped in every file, and only that text.
    named = catalog_text.drop_header_lines(_feed(spark, ODD_LINES), header=HEADER)
    assert sorted((r.source_file, r.line_no) for r in named.collect()) == sorted(
        (f, n) for f, n, line in ODD_LINES if line != HEADER
    )


def test_drop_header_lines_counts_a_copied_header_once(spark):
    copied = ODD_LINES + [("b.csv", 1, "﻿" + HEADER)]
    kept = catalog_text.drop_header_lines(_feed(spark, copied))
    assert kept.count() == catalog_text.drop_header_lines(_feed(spark, ODD_LINES)).count()


def _write_files(root, rows):
    for name in sorted({f for f, _, _ in rows}):
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for f, _, line in rows if f == name) + "\n")


def test_csv_scan_reads_valid_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = [(f, n, line) for f, n, line in ODD_LINES if (f, n) in {("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 5), ("a.csv", 6)}]
    _write_files(root, good)
    got = catalog_text.csv_scan(spark, root)
    assert got.columns == [n for n, _ in catalog_text.CATALOG_FIELDS]
    rows = got.collect()
    assert len(rows) == 4
    assert sorted(r.memory for r in rows) == ["256GB SSD", "256GB SSD", "256GB SSD", "256GB, SSD"]


def test_csv_scan_fails_on_an_invalid_line(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_files(root, ODD_LINES)
    with pytest.raises(Exception, match="invalid catalog line"):
        catalog_text.csv_scan(spark, root).collect()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_catalog_survives_a_csv_round_trip(spark, data_root, data):
    tables_dir = os.path.join(data_root, data)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {data} tables")
    names = [n for n, _ in catalog_text.CATALOG_FIELDS]
    catalog = tables.listings(spark, tables_dir).select(*names).where(
        F.col("price").isNotNull() & F.col("year").isNotNull() & F.col("sales").isNotNull()
    )
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "catalog")
    # Quotes inside fields are doubled, as the loader expects; each part file has its
    # header; spaces around labels are kept, since they are part of the label.
    (
        catalog.repartition(3).write.option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    got = catalog_text.csv_scan(spark, out)
    # A missing label is written as an empty field and read back as "".
    labels = [n for n, t in catalog_text.CATALOG_FIELDS if n not in ("price", "year", "sales")]
    expected = catalog.select(*[F.coalesce(F.col(n), F.lit("")).alias(n) if n in labels else F.col(n) for n in names])
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0
