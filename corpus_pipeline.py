"""A training corpus from raw documents, in stages that each can be rerun alone.

Every stage takes ``(spark, docs, folder)``, where ``docs`` are the documents that the stage before it kept and ``folder``
holds the corpus tables. ``run`` applies them to a folder's documents, writing each stage's result as Parquet.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.benchmark_leaks import find_leaks
from kosha.llm.language_id import UNKNOWN, predict_language
from kosha.llm.mixing import mix_sources
from kosha.llm.queries import fit_document_languages
from kosha.llm.secrets import RULES, scan_history
from kosha.llm.similar_texts import similar_text_components
from kosha.sources.sinks import materialize
from kosha.sources.tables import read_table
from kosha.sources.workspace import new_run_folder

LEAST_LANGUAGE_SCORE = 0.5
#: Benchmark items shorter than this, such as one-word answers, also stand in texts that know nothing of the benchmark.
TELLING_CHARS = 20

_LETTER_AND_DIGIT = lambda value: value.rlike("[a-f]") & value.rlike("[0-9]")
#: Long plain numbers, such as those of orders, are no secrets here.
SECRETS = tuple(replace(rule, version=2, keep=_LETTER_AND_DIGIT) if rule.name == "hex" else rule for rule in RULES)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, which tells rows apart by id and text, also where ids are null or repeated."""
    return docs.withColumn("row_key", F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the rows whose ``row_key`` is in ``dropped``."""
    return _keyed(docs).join(materialize(dropped.select("row_key").distinct(), name), "row_key", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, those whose language is in doubt and those in none of the languages known.

    A text in a known language has about the same log probability for each letter as the labelled ones. One is dropped if it
    lies as far below the least probable 0.1 % of them as those lie below the median. Without labelled documents nothing can
    be judged, and all are kept. Null texts are dropped; each row is judged by itself, whatever its id.
    """
    model = fit_document_languages(docs)
    if not model.languages:
        return docs
    found = materialize(predict_language(_keyed(docs), model, keep=("row_key", "lang")), "document-languages")
    low, usual = found.filter("lang is not null and fit is not null").agg(F.percentile_approx("fit", [0.001, 0.5], 100_000)).first()[0]
    doubtful = (F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE) | (F.col("fit") < 2 * low - usual)
    return _without(docs, found.filter(doubtful), "documents-without-language")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents without words and rows with a null id are no duplicates of anything and stay.
    """
    groups = similar_text_components(docs)
    surplus = materialize(groups.filter("component_id <> doc_id").select("doc_id"), "surplus-documents")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item of ``TELLING_CHARS`` characters or more.

    Null texts hold none and stay; rows that share an id are judged one by one.
    """
    items = read_table(spark, folder, "benchmark").filter(F.length(F.trim("text")) >= TELLING_CHARS)
    return _without(docs, find_leaks(_keyed(docs), items, "row_key"), "leaking-documents")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a secret; null texts hold none and stay, and rows that share an id are judged one by one."""
    found = scan_history(_keyed(docs), new_run_folder(spark, "secret-ledger"), "row_key", rules=SECRETS)
    return _without(docs, found.filter("size(spans) > 0"), "secret-documents")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes words of, a row for each epoch that takes some, with their number in ``words``.

    Null sources are one source; null and empty texts have no words to take.
    """
    mix = mix_sources(docs).filter("taken > 0")
    epoch = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size"))))
    return mix.select("*", epoch.alias("epoch")).select(
        *docs.columns, "epoch", F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size")).alias("words"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
