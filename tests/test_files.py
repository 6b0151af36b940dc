"""Raw export readers: gzip JSON lines, gzip CSV and CSV-in-tar archives, dispatched by
file suffix and registered as views named after the files."""

import csv
import gzip
import io
import json

import pyarrow.parquet as pq
import pytest

from liftlens.sources.files import format_of, load_datasets, register_views, table_name_of
from liftlens.sources.schemas import ORDER_COLUMNS


def _rows(path, columns=None):
    return pq.read_table(path, columns=columns).to_pylist()


def _canon(rows, columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def exports(spark, data_root, tmp_path_factory):
    """gzip exports written from the sf0.01 tables into a scratch folder."""
    src = data_root / "sf0.01"
    out = tmp_path_factory.mktemp("exports")
    orders = _rows(src / "order_log.parquet", ORDER_COLUMNS)
    with gzip.open(out / "order.json.gz", "wt", encoding="utf-8") as fh:
        for r in orders:
            fh.write(json.dumps(r, ensure_ascii=False) + "\n")
    for name, table in [("restaurant", "merchants"), ("consumer", "consumers")]:
        rows = _rows(src / f"{table}.parquet")
        columns = list(rows[0])
        with gzip.open(out / f"{name}.csv.gz", "wt", encoding="utf-8", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(columns)
            for r in rows:
                w.writerow(["" if r[c] is None else r[c] for c in columns])
    archive = _rows(src / "assignment_archives.parquet", ["content"])[0]["content"]
    (out / "ab_test_ref.tar.gz").write_bytes(archive)
    paths = [str(out / f) for f in ["order.json.gz", "restaurant.csv.gz", "consumer.csv.gz", "ab_test_ref.tar.gz"]]
    return src, paths


def test_formats_follow_the_longest_suffix():
    assert format_of("s3a://bucket/x.csv.tar.gz") == "tar_csv"
    assert format_of("/a/b/order.json.gz") == "json"
    assert format_of("/a/b/r.csv") == "csv"
    assert table_name_of("/a/b/ab_test_ref.tar.gz") == "ab_test_ref"
    with pytest.raises(ValueError):
        format_of("/a/b/notes.txt")


def test_exports_read_back_as_the_landed_rows(spark, exports):
    src, paths = exports
    tables = register_views(load_datasets(spark, paths))
    assert set(tables) == {"order", "restaurant", "consumer", "ab_test_ref"}

    got = [r.asDict() for r in spark.table("order").collect()]
    assert _canon(got, ORDER_COLUMNS) == _canon(_rows(src / "order_log.parquet", ORDER_COLUMNS), ORDER_COLUMNS)

    for name, table in [("restaurant", "merchants"), ("consumer", "consumers")]:
        want = _rows(src / f"{table}.parquet")
        columns = list(want[0])
        # CSV cannot tell an empty field from a missing one; both read back as NULL.
        want = {tuple(None if r[c] in (None, "") else r[c] for c in columns) for r in want}
        got = [tuple(r[c] for c in columns) for r in spark.table(name).collect()]
        assert len(got) == len(set(got))
        assert set(got) == want

    from liftlens.plans import jobs

    arms = {tuple(r) for r in spark.table("ab_test_ref").collect()}
    assert arms == {tuple(r) for r in jobs.scan_assignment_archives(spark, str(src)).collect()}


def test_readout_from_export_files_equals_that_of_the_landed_tables(spark, exports):
    from liftlens.plans import readout

    src, paths = exports
    got = readout.readout_of_exports(spark, paths)
    assert spark.table("order").count() == spark.table("order").select("order_id").distinct().count()
    content = _rows(src / "assignment_archives.parquet", ["path"])[0]["path"]
    log, archives, merchants = (spark.read.parquet(str(src / f"{t}.parquet")) for t in ("order_log", "assignment_archives", "merchants"))
    want = readout.experiment_readout(log, archives.filter(archives.path == content), merchants)
    key = lambda r: (str(r["customer_categorization"]), r["metric"])
    for a, b in zip(sorted(got.collect(), key=key), sorted(want.collect(), key=key), strict=True):
        assert key(a) == key(b) and (a.n_target, a.n_control, a.is_lift) == (b.n_target, b.n_control, b.is_lift)
        assert (a.mean_target, a.mean_control, a.p_value) == pytest.approx((b.mean_target, b.mean_control, b.p_value), rel=1e-9)
