"""From raw documents to a training mix, in five stages.

Each stage is a function of (spark, documents, folder) that returns the
documents it keeps; ``run`` applies them in order, writing every result to the
shared folder before the next stage reads it.  ``folder`` holds the tables that
stages compare with.

Any column may be null; null, empty and repeated rows pass through each stage
by the rule its docstring names, and an empty table stays empty.  Further
columns are carried along, except that one named like a finding of a stage
(such as ``fingerprint`` or ``spans``) holds that finding afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import decontamination, language, mixing, personal_data, simhash
from postpulse.session import saved


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold no language, null and empty texts among them; fill in the language where it is missing."""
    found = docs.withColumn("_found", language.prediction(F.col("text"), language.train(docs, "text", "lang")))
    predicted = F.nullif("_found.language", F.lit(language.UNDETERMINED))
    return found.where("NOT _found.rejected").withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    rows = saved(docs.withColumns({"fingerprint": simhash.fingerprint(F.col("text")),
                                   "_row": F.monotonically_increasing_id()}), "fingerprinted")
    # Ids may repeat or be null, so groups are formed by row.
    groups = simhash.near_duplicate_groups(rows.select("doc_id", "_row", "fingerprint"), "_row")
    kept = (groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
            .select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    judged = decontamination.with_contamination(docs, "text", benchmark, "item_id", "text")
    return judged.where("NOT contaminated").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    found = personal_data.personal_spans(docs, "text")
    text = personal_data.redacted(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row for each copy of a document that the mix of sources takes, numbered in ``copy``."""
    mix = mixing.mixed(mixing.with_size(docs, "text"), "source", "doc_id").where("copies > 0")
    kept = [c for c in docs.columns if c != "copy"]
    return mix.select(*kept, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
