"""File sources and sinks on small files the test writes."""

import tempfile
from pathlib import Path

from pyspark.sql import types as T
from adlens.sources.csv_io import read_legacy_export, read_mapping, write_partitioned


def test_mapping_file_later_line_wins(spark):
    folder = Path(tempfile.mkdtemp(prefix="adlens-map-"))
    (folder / "roles.csv").write_text("Accounting,Finance\nSales,Commercial\nAccounting,Money\n", encoding="utf-8")
    got = {r.raw_value: r.mapped_value for r in read_mapping(spark, str(folder / "roles.csv")).collect()}
    assert got == {"Accounting": "Money", "Sales": "Commercial"}


def test_mapping_values_are_kept_exactly(spark):
    folder = Path(tempfile.mkdtemp(prefix="adlens-map-"))
    (folder / "odd.csv").write_text('" Sales ","a ""b"", c"\n"two\nlines",NA\nnone,""\n\u0645\u0628\u064a\u0639\u0627\u062a,x\n',
                                    encoding="utf-8")
    got = {r.raw_value: r.mapped_value for r in read_mapping(spark, str(folder / "odd.csv")).collect()}
    assert got == {" Sales ": 'a "b", c', "two\nlines": "NA", "none": "", "\u0645\u0628\u064a\u0639\u0627\u062a": "x"}


def test_older_export_with_more_columns_times_and_escaped_arabic(spark):
    """The export is made up for the test; its escapes are those of printed bytes."""
    folder = Path(tempfile.mkdtemp(prefix="adlens-old-"))
    (folder / "jobs.csv").write_text(
        "row,postdate,job-company-name,num_applicants,job_roles,salary\n"
        "0,8/30/2017 14:05,b'\\xd8\\xb4\\xd8\\xb1\\xd9\\x83\\xd8\\xa9 O\\'Neil',\"1,204\",\"['Sales', b'\\xd8\\xb4']\",b'x'\n"
        "1,9/1/2017,Plain 'quoted',,[],\n", encoding="utf-8")
    a, b = read_legacy_export(spark, str(folder / "jobs.csv")).orderBy("postdate").collect()
    assert (str(a.postdate), a.job_company_name, a.num_applicants, a.job_roles) == (
        "2017-08-30", "\u0634\u0631\u0643\u0629 O'Neil", 1204, ["Sales", "\u0634"])
    assert (str(b.postdate), b.job_company_name, b.num_applicants, b.job_roles, b.gender) == (
        "2017-09-01", "Plain 'quoted'", None, [], None)


def test_partitioned_rewrite_touches_only_its_part(spark):
    path = tempfile.mkdtemp(prefix="adlens-part-") + "/urls"
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "fsubreg string, id long")
    write_partitioned(df, path, ["fsubreg"])
    write_partitioned(spark.createDataFrame([("a", 9)], "fsubreg string, id long"), path, ["fsubreg"])
    got = sorted((r.fsubreg, r.id) for r in spark.read.parquet(path).collect())
    assert got == [("a", 9), ("b", 3)]
