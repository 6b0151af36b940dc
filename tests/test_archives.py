"""Assignment archives: member rules, header matching and the member inventory."""

import io
import tarfile
import tracemalloc
from itertools import islice

from liftlens.sources.archives import ArchiveSource, archive_member_inventory, read_tar_csv, scan_archive_rows
from liftlens.sources.exports import write_archives
from liftlens.sources.schemas import ASSIGNMENT_SCHEMA


def _archive(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        d = tarfile.TarInfo("d")
        d.type = tarfile.DIRTYPE
        tar.addfile(d)
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


MEMBERS = [
    ("d/a.csv", "customer_id,is_target\n007,target\né,control\n".encode("latin-1")),
    ("d/b.csv", b"is_target,customer_id\r\ntarget,007\r\n"),
    ("d/c.csv", b"customer_id\nx\n\n"),
    ("d/header.csv", b"customer_id,is_target\n"),
    ("d/empty.csv", b""),
    ("d/._a.csv", b"\x00\x05\x16\x07binary sidecar"),
    ("d/e.csv", b"customer_id,is_target\ny,control \nz,\n"),
]


def _df(spark, blobs):
    rows = [(f"a{i}.tar.gz", blob) for i, blob in enumerate(blobs)]
    return spark.createDataFrame(rows, "path string, content binary")


def test_scan_reads_members_by_header_name(spark):
    rows = {(r["customer_id"], r["is_target"]) for r in scan_archive_rows(_df(spark, [_archive(MEMBERS)])).collect()}
    assert rows == {("007", "target"), ("é", "control"), ("x", None), ("y", "control "), ("z", None)}


def test_rows_repeated_across_archives_collapse(spark):
    blob = _archive(MEMBERS[:2])
    assert scan_archive_rows(_df(spark, [blob, blob])).count() == 2


def test_a_stray_quote_costs_no_other_line(spark):
    lines = ['customer_id,is_target', '"open,target', 'b,control', 'c"d,target', '"e ""f"" g,h",control', '"i"j,target', "k" * 200_000 + ',"target', 'l\rm,target']
    rows = {tuple(r) for r in scan_archive_rows(_df(spark, [_archive([("a.csv", "\n".join(lines).encode())])])).collect()}
    assert rows == {('"open', "target"), ("b", "control"), ('c"d', "target"), ('e "f" g,h', "control"), ('"i"j', "target"), ("k" * 200_000, '"target'), ("l\rm", "target")}


def test_inventory_classifies_every_member(spark):
    rows = {r["member"]: (r["kind"], r["size"], r["n_lines"]) for r in archive_member_inventory(_df(spark, [_archive(MEMBERS)])).collect()}
    assert rows["d"] == ("directory", 0, None)
    assert rows["d/a.csv"][0] == "csv" and rows["d/a.csv"][2] == 2
    assert rows["d/b.csv"][2] == 1
    assert rows["d/c.csv"][2] == 1
    assert rows["d/header.csv"] == ("header_only", 22, None)
    assert rows["d/empty.csv"] == ("empty", 0, None)
    assert rows["d/._a.csv"][0] == "sidecar"


def test_real_archives_give_both_arms(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/assignment_archives.parquet")
    labels = {r["is_target"] for r in scan_archive_rows(df).collect()}
    assert {"target", "control"} <= labels


def test_archives_read_in_pieces(spark, sf0001, scratch):
    archives = spark.read.parquet(f"{sf0001}/assignment_archives.parquet")
    write_archives(archives, f"{scratch}/archives")
    with open(f"{scratch}/archives/more.tar.gz", "wb") as file:
        file.write(_archive(MEMBERS))
    whole, pieces = (read_tar_csv(spark, f"{scratch}/archives", in_pieces=p) for p in (False, True))
    assert set(whole.collect()) == set(pieces.collect()) > set(scan_archive_rows(archives).collect())
    assert set(map(tuple, read_tar_csv(spark, f"{scratch}/archives/more.tar.gz", ("is_target",), in_pieces=True).collect())) == {("target",), ("control",), ("control ",), (None,)}


def test_memory_does_not_grow_with_the_unpacked_size(tmp_path):
    """300 MB of lines, packed to a few hundred kilobytes, are read with little memory."""
    info = tarfile.TarInfo("large.csv")
    lines = b"customer_id,is_target\n" + b"abc,target\n" * 27_000_000
    info.size = len(lines)
    with tarfile.open(tmp_path / "large.tar.gz", "w:gz", compresslevel=1) as tar:
        tar.addfile(info, io.BytesIO(lines))
    del lines
    reader = ArchiveSource({"path": str(tmp_path)}).reader(ASSIGNMENT_SCHEMA)
    tracemalloc.start()
    rows = reader.read(reader.partitions()[0])
    assert all(row == ("abc", "target") for row in islice(rows, 1_000_000))
    assert tracemalloc.get_traced_memory()[1] < 5_000_000
    tracemalloc.stop()
