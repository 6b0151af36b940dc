"""Secret scans: patterns propose candidates, a random forest removes the false ones.

Candidates are long tokens with a digit and values assigned to a name such as ``password``.
Each is described by its length, how often its characters change kind or differ, how much of
it consists of words that the corpus itself uses, its file path, and the words around it.
The forest is trained on labelled findings. Everything here is DataFrame functions and
Spark's own forest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.llm.common import stage
from liftlens.llm.components import join_skewed
from liftlens.operators.joins import broadcast_if_small

#: A token of 16 or more characters with a digit among its first 64.
LONG_TOKEN = r"(?<![A-Za-z0-9_+/\-])(?=[A-Za-z_+/\-]{0,63}[0-9])[A-Za-z0-9_+/\-]{16,}={0,2}"
#: A value of 6 or more characters assigned to a telling name.
ASSIGNED = r"(?:[Pp]assw(?:or)?d|PASSWORD|[Ss]ecret|SECRET|[Tt]oken|TOKEN|[Kk]ey|KEY)[\"']?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"',;]{6,})"
CONTEXT = 48
SECRET_WORDS = r"(?i)(pass(word|wd)?|secret|token|api.?key|credential|auth|private)"
HARMLESS_WORDS = r"(?i)(sha\d*|md5|hash|checksum|digest|commit|uuid|version|revision|example|placeholder|isbn|order|invoice)"
HARMLESS_PATHS = r"(?i)(test|example|sample|fixture|mock|doc|readme|lock)"
COMMON_WORD_TEXTS, COMMON_WORD_SHARE = 3, 1e-4
FEATURES = ["length", "changes", "distinct", "digits", "dictionary", "path_depth", "harmless_path", "secret_before", "harmless_before", "assigned"]


def _matches(pattern: str, value: Callable[[Column], Column]) -> Column:
    """Every match in ``text`` with its ``secret``, the characters from the last match to its end
    (``span``) and the last of them before the secret (``lead``). ``value`` takes the secret
    from a match, which ends with it."""
    gaps, matches = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))

    def piece(pair: Column, place: Column) -> Column:
        gap, match = pair["gap"], pair["match"]
        secret = value(match)
        lead = F.concat(F.right(gap, F.lit(CONTEXT)), F.substring(match, F.lit(1), F.length(match) - F.length(secret)))
        return F.struct(F.lit(pattern == ASSIGNED).alias("assigned"), place.alias("place"), secret.alias("secret"),
                        (F.length(gap) + F.length(match)).alias("span"), lead.alias("lead"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    # Most texts hold no match: they are not searched again for the gaps.
    return F.when(F.size(matches) > 0, F.transform(pairs, piece))


def candidates(docs: DataFrame, id_column: str, text_column: str, path_column: str | None) -> DataFrame:
    """Every place of a candidate in each row: ``doc_id``, ``path``, ``secret``, ``start`` (from
    0), the text ``before`` it, and ``value`` (equal for the places of a secret in one text).

    Only the matches and what stands just before them leave the texts, and places are running
    sums, so the work grows with the candidates of a text and not with their square.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    path = F.coalesce(F.col(path_column).cast("string"), F.lit("")) if path_column else F.lit("")
    found = F.array_compact(F.array(_matches(LONG_TOKEN, lambda match: match), _matches(ASSIGNED, lambda match: F.regexp_extract(match, ASSIGNED, 1))))
    rows = docs.select(F.col(id_column).alias("doc_id"), path.alias("path"), text.alias("text"))
    each = rows.select("doc_id", "path", F.xxhash64("path", "text").alias("text_key"), F.monotonically_increasing_id().alias("row"), F.flatten(found).alias("found"))
    each = stage(each.filter(F.size("found") > 0).select("doc_id", "path", "text_key", "row", F.inline("found")), "secret-matches")
    order = Window.partitionBy("row", "assigned").orderBy("place")
    end = F.sum("span").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A match has at least six characters, so a few before it fill the context.
    earlier = F.collect_list(F.concat("lead", "secret")).over(order.rowsBetween(-CONTEXT // 6, -1))
    placed = each.select("*", (end - F.length("secret")).alias("start"), F.right(F.concat(F.array_join(earlier, ""), "lead"), F.lit(CONTEXT)).alias("before"))
    return placed.dropDuplicates(["row", "secret", "start"]).select(
        "doc_id", "path", "secret", F.col("start").cast("int").alias("start"), "before", F.struct("text_key", "secret").alias("value"))


def _letters(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), "[^a-z]+"), lambda w: F.length(w) >= 3))


def corpus_words(docs: DataFrame, text_column: str, found: DataFrame) -> DataFrame:
    """Letter runs of the candidates that stand as words in enough different texts (``word``):
    in a share of ``COMMON_WORD_SHARE``, and in ``COMMON_WORD_TEXTS`` at least."""
    wanted = found.select(F.explode(_letters(F.col("secret"))).alias("word")).distinct()
    texts = docs.select(F.col(text_column).cast("string").alias("text")).filter("text is not null").withColumn("text_key", F.xxhash64("text"))
    copies = stage(texts.groupBy("text_key").count(), "text-copies")
    least = max(COMMON_WORD_TEXTS, COMMON_WORD_SHARE * copies.count())
    # Only texts with copies need their key to be counted once.
    copied = stage(copies.filter("count > 1").select(F.col("text_key").alias("copied")), "copied-texts")
    keyed = texts.join(broadcast_if_small(copied), F.col("text_key") == F.col("copied"), "left")
    used = keyed.select("copied", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\s.,;:!?()]+"))).alias("word"))
    known = used.join(broadcast_if_small(stage(wanted, "letter-runs")), "word", "left_semi")
    counts = known.groupBy("word").agg((F.count(F.when(F.col("copied").isNull(), 1)) + F.countDistinct("copied")).alias("texts"))
    return counts.filter(F.col("texts") >= least).select("word")


def describe(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``found`` with the numeric columns ``FEATURES``."""
    secret, length = F.col("secret"), F.greatest(F.length("secret"), F.lit(1))
    runs = found.select("secret", F.explode(_letters(secret)).alias("word")).distinct()
    covered = join_skewed(runs, dictionary, "word").groupBy("secret").agg(F.sum(F.length("word")).alias("covered"))
    kinds = F.translate(secret, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "a" * 26 + "A" * 26 + "0" * 10)
    return join_skewed(found, covered, "secret", "left").select(
        *found.columns, F.length("secret").cast("double").alias("length"),
        (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / length).alias("changes"),
        (F.size(F.array_distinct(F.split(secret, ""))) / length).alias("distinct"),
        (F.length(F.regexp_replace(secret, "[^0-9]", "")) / length).alias("digits"),
        F.least(F.coalesce("covered", F.lit(0)) / length, F.lit(1.0)).alias("dictionary"),
        F.size(F.split("path", "/")).cast("double").alias("path_depth"),
        F.col("path").rlike(HARMLESS_PATHS).cast("double").alias("harmless_path"),
        F.col("before").rlike(SECRET_WORDS).cast("double").alias("secret_before"),
        F.col("before").rlike(HARMLESS_WORDS).cast("double").alias("harmless_before"),
        F.col("before").rlike(r"[:=]\s{0,3}[\"']?$").cast("double").alias("assigned"))


def fit_forest(findings: DataFrame, dictionary: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel:
    """Train on labelled findings: ``secret``, ``before``, ``path`` and ``label`` (1 for a real
    secret). Rows with a null among ``secret`` and ``label`` are ignored."""
    known = findings.filter("secret is not null and label is not null").fillna("", ["before", "path"])
    table = stage(describe(known.withColumn("label", F.col("label").cast("double")), dictionary), "labelled-findings")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=11)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(table)


def scan_secrets(docs: DataFrame, findings: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 path_column: str | None = None, least: float = 0.5) -> DataFrame:
    """Every place of a candidate in ``docs``: ``doc_id``, ``secret``, ``start`` (its character,
    from 0), ``score`` of the place (0 to 1) and ``is_secret``.

    A value is secret at all its places in a text if any of them has a ``score`` of ``least``
    or more. Null texts hold nothing; a null path counts as empty; repeated rows give
    repeated findings.
    """
    found = stage(candidates(docs, id_column, text_column, path_column), "secret-candidates")
    both = found.select("secret").unionByName(findings.select("secret"))
    dictionary = stage(corpus_words(docs, text_column, both), "corpus-words")
    scored = fit_forest(findings, dictionary).transform(describe(found, dictionary))
    judged = stage(scored.select("doc_id", "secret", "start", "value", vector_to_array("probability")[1].alias("score")), "secret-scores")
    highest = judged.groupBy("value").agg(F.max("score").alias("highest"))
    return join_skewed(judged, highest, "value").select("doc_id", "secret", "start", "score", (F.col("highest") >= least).alias("is_secret"))
