"""The CSV form of the extract gives the same cohort as the Parquet form; readers keep text as exported."""

from __future__ import annotations

import os
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cohortkit.operators.cohort import assemble_cohort, cohort_parts
from cohortkit.plans.load import load_csv_extract
from cohortkit.sources.normalize import load_normalized
from cohortkit.sources.csv import read_csv, read_csv_inferred, read_csv_with_nulls
from cohortkit.sources.tables import RAW_TABLES, RawSources
from cohortkit.spec import OVERDOSE_STUDY
from tests.conftest import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def csv_root(spark, sf0001, tmp_path_factory):
    out = tmp_path_factory.mktemp("csv")
    for name in RAW_TABLES:
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.option("header", True).option("escape", '"').csv(
            str(out / f"{name}.csv")
        )
    return str(out)


def _cohort(spark, root, fmt):
    rel = load_normalized(RawSources(spark, root, fmt))
    return assemble_cohort(cohort_parts(rel["encounters"], rel["medications"], rel["patients"], OVERDOSE_STUDY))


def test_csv_and_parquet_give_the_same_cohort(spark, sf0001, csv_root):
    assert_same_rows(spark_rows(_cohort(spark, csv_root, "csv")), spark_rows(_cohort(spark, sf0001, "parquet")))


def test_csv_reader_keeps_text(spark, csv_root):
    meds = RawSources(spark, csv_root, "csv").medications
    assert all(t == "string" for _, t in meds.dtypes)
    assert meds.where("CODE = '0070618'").count() > 0


def test_inferred_and_null_readers(spark, csv_root):
    inferred = read_csv_inferred(spark, os.path.join(csv_root, "patients.csv"))
    assert dict(inferred.dtypes)["DEATHDATE"] == "string"
    nulls = read_csv_with_nulls(spark, os.path.join(csv_root, "patients.csv"))
    assert nulls.where("DEATHDATE = 'NA'").count() == 0
    assert nulls.where("DEATHDATE IS NULL").count() == inferred.where("DEATHDATE = 'NA'").count()


def _write(df, path):
    """A headered CSV in which null is nothing, empty text is "" and outer spaces stay."""
    options = {"header": True, "escape": '"', "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.options(**options).csv(path)


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of 500 bytes, so records often run over the end of one."""
    settings = {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_every_cell_survives_in_many_blocks(spark, tmp_path, small_blocks):
    rng = random.Random(1)
    cells = [None, "", "NA", " x ", "a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf\r", "\n", "é漢", "0070", '"\n"\n,"', "#", "\t", "\\", '\\"']
    cells.append("x" * 300 + "\n" * 5 + "y" * 1200)
    for width in (2, 5):
        rows = [tuple(rng.choice(cells) for _ in range(width)) for _ in range(600)]
        df = spark.createDataFrame(rows, ", ".join(f"`c {i}` string" for i in range(width)))
        _write(df.coalesce(1), str(tmp_path / f"{width}.csv"))
        back = read_csv(spark, str(tmp_path / f"{width}.csv"))
        assert back.columns == df.columns
        assert_same_rows(spark_rows(back), rows)


def test_line_ends_byte_order_mark_and_column_order(spark, tmp_path, small_blocks):
    (tmp_path / "a.csv").write_bytes('\ufeffid,"na,me"\r\n1,"x\r\ny"\r\n\r\n2,\r\n'.encode())
    (tmp_path / "b.csv").write_bytes(b'"na,me",id,more\nz,3,w\n"",4,"last ""line"""')
    rows = read_csv(spark, str(tmp_path))
    assert set(rows.columns) == {"id", "na,me", "more"}
    found = {r["id"]: (r["na,me"], r["more"]) for r in rows.collect()}
    assert found == {"1": ("x\r\ny", None), "2": (None, None), "3": ("z", "w"), "4": ("", 'last "line"')}


def test_a_blank_line_is_a_null_where_there_is_one_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text('only\nx\n\n""\n')
    assert_same_rows(spark_rows(read_csv(spark, str(tmp_path))), [("x",), (None,), ("",)])


def test_rows_of_another_length_stop_the_job(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path)).collect()
    assert read_csv(spark, str(tmp_path), mode="PERMISSIVE").count() == 2


def test_loaded_tables_equal_the_originals(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    for name in RAW_TABLES:
        _write(spark.read.parquet(f"{root}/{name}.parquet"), str(tmp_path / "csv" / f"{name}.csv"))
    report = load_csv_extract(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))
    for name in RAW_TABLES:
        given, loaded = (spark.read.parquet(f"{r}/{name}.parquet") for r in (root, tmp_path / "tables"))
        assert_same_rows(spark_rows(loaded.select(*[f"`{c}`" for c in given.columns])), spark_rows(given))
        for row in report.where(f"dataset = '{name}'").collect():
            values = [r[0] for r in given.select(f"`{row.column_name}`").collect()]
            filled = [v for v in values if v is not None]
            assert row[2:] == (len(values), len(filled), filled.count(""), sum(map(len, filled)), min(filled, default=None), max(filled, default=None))
    assert_same_rows(spark_rows(_cohort(spark, str(tmp_path / "tables"), "parquet")), spark_rows(_cohort(spark, root, "parquet")))
