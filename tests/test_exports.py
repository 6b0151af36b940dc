"""Exports written and read back hold the same rows, whatever stands in their values."""

from __future__ import annotations

import gzip

import pytest

from liftlens.plans import jobs
from liftlens.sources.exports import write_exports
from liftlens.sources.files import load_datasets, read_csv_text
from liftlens.sources.schemas import CONSUMER_COLUMNS, CONSUMER_SCHEMA, MERCHANT_SCHEMA, ORDER_SCHEMA

VALUES = [None, "", " x ", 'say "hi"', '"', '""', "a,b", "line\nbreak", "line\r\nbreak", "\r", "\\", 'ends with \\"', "é漢  ﬁ", "#no comment", "\t", "NULL", "'"]


def test_any_text_survives_the_files(spark, scratch, sf0001):
    columns = len(CONSUMER_COLUMNS)
    people = [tuple(VALUES[(i + k) % len(VALUES)] for k in range(columns)) for i in range(len(VALUES))] + [(None,) * columns, ("",) * columns]
    consumers = spark.createDataFrame(people, CONSUMER_SCHEMA).repartition(3)
    orders = [(v, VALUES[i - 1], None, v, -0.1 * i, v, *[None] * 7) for i, v in enumerate(VALUES)] + [(None,) * 13]
    orders = spark.createDataFrame(orders, ORDER_SCHEMA)
    archives = spark.read.parquet(f"{sf0001}/assignment_archives.parquet")
    paths = write_exports(orders, consumers, spark.createDataFrame([], MERCHANT_SCHEMA), archives, scratch + "/a")
    tables = load_datasets(spark, paths)
    assert set(map(tuple, tables["consumer"].collect())) == set(people)
    assert sorted(map(repr, tables["order"].collect())) == sorted(map(repr, orders.collect()))
    assert tables["restaurant"].count() == 0
    assert set(tables["ab_test_ref"].collect()) == set(jobs.scan_assignment_archives(spark, sf0001).collect())


def test_files_with_other_line_ends(spark, tmp_path):
    with gzip.open(tmp_path / "c.csv.gz", "wt", newline="") as file:
        file.write('id,name\r\n1,"Ana ""Nina"" S"\r\n2,\r\n2,""\r\n')
    assert set(map(tuple, read_csv_text(spark, str(tmp_path / "c.csv.gz")).collect())) == {("1", 'Ana "Nina" S'), ("2", None), ("2", "")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_readout_through_the_files_equals_the_direct_one(spark, data_root, folder):
    if not (data_root / folder).exists():
        pytest.skip(f"no folder {folder}")
    got, want = (sorted(map(repr, job(spark, str(data_root / folder)).collect())) for job in (jobs.exports_to_readout, jobs.experiment_readout))
    assert got == want and got
    assert {t.name for t in spark.catalog.listTables()} >= {"order", "consumer", "restaurant", "ab_test_ref"}
