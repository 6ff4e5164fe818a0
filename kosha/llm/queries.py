"""Jobs over a folder of corpus tables, one function per job taking ``(spark, folder)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.benchmark_leaks import find_leaks
from kosha.llm.fill_in_middle import fill_in_middle
from kosha.llm.language_id import PieceModel, fit_piece_model, predict_language, read_vocabulary
from kosha.llm.licenses import find_licenses
from kosha.llm.mixing import mix_sources
from kosha.llm.personal_data import KINDS, find_personal_data
from kosha.llm.repeated_lines import drop_repeated_lines
from kosha.llm.secrets import RULES, scan_history
from kosha.llm.similar_texts import similar_text_components
from kosha.llm.similar_vectors import similar_vector_components
from kosha.llm.source_divergence import source_divergence
from kosha.llm.spans import joined_spans
from kosha.sources.tables import read_table
from kosha.sources.workspace import new_run_folder

BASE_SECRETS = ("assign", "access", "hex")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among the near duplicates it is linked with."""
    return similar_text_components(read_table(spark, folder, "documents"))


def _counts(kinds: Sequence[str], spans: str) -> list[Column]:
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return [count(k) for k in kinds]


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, from a first scan into a fresh ledger.

    ``base_sha256`` digests the spans of the three base rules, to compare scans without showing secrets' places.
    """
    found = scan_history(read_table(spark, folder, "documents"), new_run_folder(spark, "secret-ledger"), "doc_id")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_SECRETS))
    return found.select("doc_id", *_counts(BASE_SECRETS, "spans"), F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"),
                        *_counts([r.name for r in RULES if r.name not in BASE_SECRETS], "spans"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; ``base_sha256`` digests the spans that fixed patterns find."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *_counts([k.name for k in KINDS], "base"),
                        F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 3, 1, 2 and has 1.5 times the corpus's words."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def _held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a hash of their id, from which no model learns."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_document_languages(docs: DataFrame) -> PieceModel:
    """A language model of the labelled documents that are not held out."""
    rows = docs.select(F.col("doc_id").alias("id"), "lang", "text").filter("id is not null")
    return fit_piece_model(rows.filter(~_held_out(F.col("id"))), read_vocabulary())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    docs = read_table(spark, folder, "documents")
    found = predict_language(docs, fit_document_languages(docs))
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, word for word or slightly edited."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents carry, as full texts or notices."""
    return find_licenses(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the one of its group to keep."""
    return similar_vector_components(read_table(spark, folder, "embeddings"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the training text and of the text read back."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"), read_back=True)
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("fim_text", 256).alias("output_sha256"), "restored_sha256")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses because newer ones repeat them, with a digest of what it keeps.

    Documents are fed in eight batches of about equal size, the newest first.
    """
    docs = read_table(spark, folder, "documents")
    bounds = docs.agg(F.percentile_approx("doc_id", [i / 8 for i in range(1, 8)]).alias("b")).first().b or []
    batch = F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda b: b >= F.col("doc_id")))
    out = drop_repeated_lines(docs, batch)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def vocabulary_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary is from the other sources of its language, and its most telling terms."""
    return source_divergence(read_table(spark, folder, "documents"))
