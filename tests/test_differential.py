"""Native text features agree with Spark ML's transformers on every post and location of sf0.01."""

from __future__ import annotations

from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from postpulse.functions import text as X
from postpulse.operators.parse import author_locations, parse_posts
from postpulse.sources import tables as T


def test_tokenizer_stop_words_and_bigrams_match_ml(spark, sf001):
    records = T.bus_records(spark, sf001)
    texts = parse_posts(records, ["Text"]).select(F.col("Text").alias("t"))
    locations = author_locations(records).select(F.col("Location").alias("t"))
    df = texts.unionByName(locations)
    tokenizer = RegexTokenizer(inputCol="t", outputCol="ml_tokens", pattern=X.TOKEN_SEPARATOR,
                               toLowercase=True, gaps=True, minTokenLength=1)
    remover = StopWordsRemover(inputCol="ml_tokens", outputCol="ml_filtered",
                               stopWords=StopWordsRemover.loadDefaultStopWords("english"))
    ngram = NGram(n=2, inputCol="ml_filtered", outputCol="ml_bigrams")
    ml = ngram.transform(remover.transform(tokenizer.transform(df)))
    native_tokens = X.tokenize(F.col("t"))
    native_filtered = X.remove_stop_words(native_tokens)
    out = ml.select(
        (native_tokens == F.col("ml_tokens")).alias("tokens_equal"),
        (native_filtered == F.col("ml_filtered")).alias("filtered_equal"),
        (X.ngrams(native_filtered) == F.col("ml_bigrams")).alias("bigrams_equal"),
    )
    counts = out.agg(*[F.count_if(~F.col(c)).alias(c) for c in out.columns], F.count(F.lit(1)).alias("n")).first()
    assert counts.n > 0
    assert (counts.tokens_equal, counts.filtered_equal, counts.bigrams_equal) == (0, 0, 0)


def test_stop_word_list_is_sparks_default():
    assert X.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
