"""Writing the source tables as the compressed export files that an analysis starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.sources.files import CSV_FORMAT
from liftlens.sources.tables import file_system


def write_exports(orders: DataFrame, consumers: DataFrame, merchants: DataFrame, archives: DataFrame, folder: str) -> list[str]:
    """Write ``order.json.gz``, ``consumer.csv.gz``, ``restaurant.csv.gz`` and
    ``ab_test_ref.tar.gz`` below ``folder``, which must not hold them yet; returns their paths.

    Each is a folder of files, one for each partition, or for each archive. Every row and
    value is written: ``load_datasets`` reads back the same rows.
    """
    paths = [f"{folder}/{name}" for name in ("order.json.gz", "consumer.csv.gz", "restaurant.csv.gz", "ab_test_ref.tar.gz")]
    orders.write.option("compression", "gzip").json(paths[0])
    for table, path in ((consumers, paths[1]), (merchants, paths[2])):
        table.write.options(**CSV_FORMAT, emptyValue='""', compression="gzip").csv(path)
    write_archives(archives, paths[3])
    return paths


def write_archives(archives: DataFrame, path: str) -> None:
    """Write each ``content`` of ``archives`` as a ``.tar.gz`` file of its own.

    The text writer stores a value's bytes as they are and ends it with the separator. That
    is a zero byte here, which gzip readers skip as padding. Rows without content are left
    out. Tasks write the files; only their names are changed afterwards.
    """
    content = archives.filter("content is not null").select(F.col("content").cast("string").alias("value"))
    content.write.options(lineSep="\0", maxRecordsPerFile=1, compression="none").text(path)
    fs, where = file_system(archives.sparkSession, path)
    for status in fs.listStatus(where):
        file = status.getPath()
        if file.getName().endswith(".txt"):
            fs.rename(file, file.suffix(".tar.gz"))
