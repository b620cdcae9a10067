"""Typed CSV reading, with and without whole-file parsing."""

from __future__ import annotations

from collections import Counter

import pytest

from crashlens.sources import csv_ingest
from crashlens.sources.csv_ingest import MALFORMED, read_raw, typed_and_quarantine


def test_split_and_whole_file_reads_agree(spark, sf0001, scratch):
    units = spark.read.parquet(f"{sf0001}/units.parquet")
    units.write.options(
        header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(f"{scratch}/units")
    whole, _ = typed_and_quarantine(read_raw(spark, f"{scratch}/units"), "units")
    split, _ = typed_and_quarantine(read_raw(spark, f"{scratch}/units", multi_line=False), "units")
    assert Counter(whole.collect()) == Counter(split.collect()) == Counter(units.collect())


def test_line_breaks_inside_quotes_need_whole_files(spark, scratch):
    # Made-up extract rows for the test: a charge text spanning two lines.
    path = f"{scratch}/charges.csv"
    with open(path, "w") as handle:
        handle.write('CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE\n1,1,1,"FAIL TO\nCONTROL SPEED"\n2,1,1,SPEEDING\n')
    typed, bad = typed_and_quarantine(read_raw(spark, path), "charges")
    assert sorted((r.CRASH_ID, r.CHARGE) for r in typed.collect()) == [(1, "FAIL TO\nCONTROL SPEED"), (2, "SPEEDING")]
    assert bad.count() == 0


def test_each_file_is_read_by_its_own_header(spark, scratch):
    # Made-up extract rows for the test: the same columns in two orders, and one more in the second file.
    for name, text in {"a": "CRASH_ID,UNIT_NBR\n6,12\n", "b": "UNIT_NBR,CRASH_ID,NOTE\n12,6,x\n"}.items():
        with open(f"{scratch}/{name}.csv", "w") as handle:
            handle.write(text)
    typed, bad = typed_and_quarantine(read_raw(spark, scratch), "charges")
    rows = sorted((r.CRASH_ID, r.UNIT_NBR, r.NOTE or "") for r in typed.collect())
    assert rows == [(6, 12, ""), (6, 12, "x")] and bad.count() == 0


def test_quoted_empty_fields_and_wrong_field_counts(spark, scratch):
    # Made-up extract rows for the test, one deliberately with a field too many.
    with open(f"{scratch}/charges.csv", "w") as handle:
        handle.write('CRASH_ID,UNIT_NBR,CHARGE\n1,"",""\n2,,\n3,1,SPEEDING,EXTRA\n')
    for multi_line in (True, False):
        typed, bad = typed_and_quarantine(read_raw(spark, f"{scratch}/charges.csv", multi_line=multi_line), "charges")
        rows = sorted((r.CRASH_ID, r.UNIT_NBR, r.CHARGE) for r in typed.collect())
        assert rows == [(1, None, ""), (2, None, None), (3, 1, "SPEEDING")]
        assert [r[MALFORMED].strip() for r in bad.collect()] == ["3,1,SPEEDING,EXTRA"]


def test_large_files_of_one_record_per_line_are_split(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_ingest, "SPLIT_ABOVE_BYTES", 10_000)
    charges = spark.range(5000).selectExpr("id AS CRASH_ID", "concat('SPEEDING, \"', id % 7, '\"') AS CHARGE")
    charges.coalesce(1).write.options(header="true", escape='"').csv(f"{scratch}/charges")
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        raw = read_raw(spark, f"{scratch}/charges")
        assert raw.rdd.getNumPartitions() > 4
        typed, bad = typed_and_quarantine(raw, "charges")
        assert Counter(typed.select("CRASH_ID", "CHARGE").collect()) == Counter(charges.collect())
        assert bad.count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)


# Made-up extract texts for the test, some of them deliberately malformed.
@pytest.mark.parametrize(
    ("text", "one_per_line"),
    [
        ('A,B\n1,"x, ""y"""\n\n2,\n3,"",z\n', True),
        ('A,B\r\n1,"x"\r\n2,y\r\n', True),
        ('A,B\n1,"x\ny"\n2,z\n', False),
        ('A,B\n1,"x\n"",""\ny"\n', False),
        ('A,B\n1,x"y"\n2,5" pipe\n', False),
        ('A,B\n1,x\ry\n2,z\n', False),
        ('A,B\n1,x\r\n2,y\n', False),
        ('A,B\n  \n1,x\n', False),
    ],
)
def test_large_files_give_the_same_rows_as_small_ones(spark, scratch, monkeypatch, text, one_per_line):
    with open(f"{scratch}/extract.csv", "w", newline="") as handle:
        handle.write(text)
    small = read_raw(spark, scratch).collect()
    monkeypatch.setattr(csv_ingest, "SPLIT_ABOVE_BYTES", 0)
    assert csv_ingest.has_record_per_line(spark, f"{scratch}/extract.csv") == one_per_line
    assert Counter(read_raw(spark, scratch).collect()) == Counter(small)
