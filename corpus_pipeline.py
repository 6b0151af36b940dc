"""From raw documents to packed training sequences, stage by stage.

``run`` writes each stage's documents to the shared work folder and reads them back for the
next one, so a failed or repeated stage starts from its predecessor's table.

A null text counts as empty. Of repeated rows one stays; rows with a null id are dropped only
for low quality or an equal text. An empty table gives an empty result. Other columns of the
documents reach the packing stage unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from liftlens.llm.common import stage
from liftlens.llm.decontaminate import drop_contaminated
from liftlens.llm.exact_dedup import drop_exact_duplicates
from liftlens.llm.near_dedup import drop_near_duplicates
from liftlens.llm.packing import pack_documents
from liftlens.llm.quality import drop_low_quality
from liftlens.sources.tables import source_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(data_dir, name))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier trained on ``labels`` accepts."""
    return drop_low_quality(docs, _table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent or more."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return drop_contaminated(docs, _table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, by the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the landed ``documents``; returns the packed sequences."""
    docs = _table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), f"corpus-{name}")
    return docs
