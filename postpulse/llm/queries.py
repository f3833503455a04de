"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder that holds ``documents``, ``pages``,
``benchmark`` or ``embeddings`` as Parquet, and covers the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    decontamination,
    filter_audit,
    language,
    licences,
    mixing,
    page_text,
    personal_data,
    repeated_passages,
    secrets,
    simhash,
    token_alignment,
    top_inner_products,
    url_filter,
)
from postpulse.llm.licence_notices import NOTICES
from postpulse.session import saved

#: Host and path prefixes whose pages are wanted or not.
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}

#: Phrases that name a licence, and the licence's label.
LICENCE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = _table(spark, folder, "documents")
    prints = saved(docs.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint")), "simhash")
    return simhash.near_duplicate_groups(prints, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_contamination(docs, "text", _table(spark, folder, "benchmark"), "item_id", "text")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _sha256(F.concat_ws(",", "items")).alias("items_sha256"), "contaminated", "matches")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that a document of smaller id holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = repeated_passages.without_repeated_passages(docs, "doc_id", "text")
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["words"])
    return kept.select("doc_id", "n_words", gone.alias("n_removed"), _sha256(F.col("kept")).alias("kept_sha256"))


def _span_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, comma-joined, in the order of the array."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, and all spans."""
    docs = _table(spark, folder, "documents")
    found = secrets.secrets(saved(docs.select("doc_id", secrets.candidates(F.col("text")).alias("found")), "secrets"),
                            "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("found", lambda s: s["kind"] < 3)
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(secrets.KINDS)),
                        _sha256(_span_text(known, secrets.KINDS)).alias("base_sha256"),
                        _span_text(F.col("found"), secrets.KINDS).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = mixing.with_size(_table(spark, folder, "documents"), "text").select("doc_id", "source", "size")
    return mixing.mixed(docs, "source", "doc_id").select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids is held out of the training."""
    docs = _table(spark, folder, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    model = language.train(docs.where(fold != 0), "text", "lang")
    found = docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                        language.prediction(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score",
                        "found.ambiguous")


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the checked kinds, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = saved(personal_data.personal_spans(docs, "text").select("doc_id", "spans"), "personal-data")
    kinds = personal_data.KINDS
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    checked = F.filter("spans", lambda s: s["kind"] < personal_data.CHECKED)
    return found.select("doc_id", *(count(k).alias(f"n_{kinds[k]}") for k in range(personal_data.CHECKED)),
                        _sha256(_span_text(checked, kinds)).alias("base_sha256"),
                        _span_text(F.col("spans"), kinds).alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url of every page is allowed, by rule or by its path template."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judged(pages, "url", URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = page_text.with_main_text(pages.withColumn("host", url_filter.host_of(F.col("url"))), "host", "html")
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    docs = saved(_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(_sha256(text)).alias("digest"),
        F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct_words"),
        capitals.alias("capitals"), F.length(text).alias("chars"), text.rlike(r"[#$%&*|]").alias("symbols")),
        "document-measures")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = filter_audit.with_earlier_copy(docs, "doc_id", "digest", "copy").join(labels, "doc_id", "left")
    return filter_audit.filter_interactions(judged, "part", {
        "A": F.col("words") < 50, "B": F.expr("100L * distinct_words < 65L * words"),
        "C": F.expr("100L * capitals > 5L * chars"), "D": F.col("symbols"), "E": F.col("copy"),
    }, {"good": F.col("good"), "toxic": F.col("toxic")})


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = licences.licence_spans(F.col("text"), NOTICES, LICENCE_PHRASES)
    docs = _table(spark, folder, "documents").select("doc_id", found.alias("found"))
    starts, named = F.col("found.phrases.start"), F.array_distinct("found.phrases.label")
    return docs.select("doc_id", "found.n_words", F.size(starts).cast("long").alias("n_base"),
                       F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                       F.array_join(F.array_sort(named), ",").alias("base_labels"),
                       F.array_join(licences.licence_labels(F.col("found")), ",").alias("labels"),
                       licences.licence_score(F.col("found")).alias("score"), F.col("found.notices").alias("notices"))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how common the links between their tokens are.

    ``tokenizers`` is the folder of the vocabulary files, ``TOKENIZER_DIR`` if not given.
    """
    files = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    digest = lambda groups: F.when(groups != "", _sha256(groups)).otherwise("")
    return token_alignment.token_alignments(
        _table(spark, folder, "documents"), "doc_id", "text", (files / "byte_bpe_50k.json").read_bytes(),
        (files / "piece_bpe_32k.model").read_bytes(), digest).withColumnRenamed("groups", "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), top_inner_products.scaled(F.col("embedding")).alias("vector"))
    return top_inner_products.top_inner_products(vectors, F.col("id") % 50 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
