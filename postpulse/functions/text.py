"""Text features as native column expressions.

All of these stay inside the JVM (no Python UDFs), so they run in Spark's
generated code next to the scan and the parser.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the tokenizer: a handle, any character that is not an ASCII
# letter, or a link.  Tokens are what lies between matches.
TOKEN_SEPARATOR = r"(@[A-Za-z0-9]+)|([^A-Za-z])|(\w+:\/\/\S+)"

# Number of hashed-feature buckets of a term-frequency vector.
NUM_FEATURES = 262144

# Spark's default English stop-word list (StopWordsRemover, "english"), 181 words in its own order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off",
    "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def word_length(text: Column) -> Column:
    """Number of pieces between single spaces, after dropping trailing spaces.

    Leading and inner empty pieces count (``"a  b"`` is 3, ``" a"`` is 2), the
    empty text counts 1 and text of only spaces 0.  Only U+0020 splits; tabs
    and newlines do not.  Counted as spaces + 1 rather than by splitting, which
    allocates nothing per row.
    """
    trimmed = F.rtrim(text)
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return (F.when(text == "", F.lit(1))
            .when(trimmed == "", F.lit(0))
            .otherwise(spaces + 1)
            .cast("int"))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character beyond the BMP counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def tokenize(text: Column) -> Column:
    """Lower-case ASCII letter runs of a text, in order, handles and links removed.

    The text is lower-cased by full Unicode case mapping, then split at every
    match of ``TOKEN_SEPARATOR`` found left to right; empty pieces are dropped.
    A null text gives null.
    """
    return F.array_remove(F.split(F.lower(text), TOKEN_SEPARATOR), "")


def remove_stop_words(tokens: Column, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Tokens not in the stop-word list, in order, repeats kept.

    Tokens are lower case already, so the match ignores case.  With more than
    a handful of words the membership test compiles to a hash-set lookup.
    """
    words = sorted(set(w.lower() for w in stop_words))
    return F.filter(tokens, lambda w: ~w.isin(words))


def ngrams(tokens: Column, n: int = 2) -> Column:
    """Neighbouring tokens joined by one space; fewer than ``n`` tokens give []."""
    if n < 1:
        raise ValueError("n must be at least 1")

    def joined(words: Column) -> Column:
        count = F.size(words) - (n - 1)
        parts = [F.slice(words, k + 1, F.greatest(count, F.lit(1))) for k in range(n)]
        out = parts[0]
        for part in parts[1:]:
            out = F.zip_with(out, part, lambda a, b: F.concat(a, F.lit(" "), b))
        return F.when(count >= 1, out).otherwise(F.array().cast("array<string>"))

    return let(tokens, joined)


def feature_bucket(token: Column, num_features: int = NUM_FEATURES) -> Column:
    """Hashed-feature bucket of a token.

    Spark's 32-bit Murmur3 ``hash`` with seed 42 over the token's UTF-8 bytes,
    taken non-negative modulo ``num_features``.  This is the hashing of the
    feature vectors the word features were first built with.
    """
    return F.pmod(F.hash(token), F.lit(num_features)).cast("int")


def term_frequencies(tokens: Column, num_features: int = NUM_FEATURES) -> Column:
    """Sparse term-frequency vector of a token list.

    An ``array<struct<index:int, tf:double>>`` listing each bucket hit by at
    least one token, ascending by index, with ``tf`` the number of tokens in it
    (collisions add up).  Buckets are sorted once and counted as run lengths:
    each sorted bucket is paired with its predecessor and position, run starts
    are kept, and a run's length is the distance to the next start.  Every
    lambda sees only its own element, so the cost is n log n in the number of
    tokens, with no shuffle.
    """
    return let(F.array_sort(F.transform(tokens, lambda w: feature_bucket(w, num_features))), _run_lengths)


def _run_lengths(buckets: Column) -> Column:
    n = F.size(buckets)
    previous = F.concat(F.array(F.lit(-1)), F.slice(buckets, 1, F.greatest(n - 1, F.lit(1))))
    positions = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    zipped = F.arrays_zip(buckets.alias("b"), previous.alias("p"), positions.alias("i"))

    def vector_of(starts: Column) -> Column:
        ends = F.concat(F.slice(F.transform(starts, lambda e: e["i"]), 2, F.greatest(n, F.lit(1))), F.array(n))
        return F.zip_with(starts, ends, lambda e, end: F.struct(
            e["b"].alias("index"), (end - e["i"]).cast("double").alias("tf")))

    vector = let(F.filter(zipped, lambda e: e["b"] != e["p"]), vector_of)
    empty = F.array().cast("array<struct<index:int,tf:double>>")
    return F.when(buckets.isNull(), F.lit(None)).when(n == 0, empty).otherwise(vector)
