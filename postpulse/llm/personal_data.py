"""Personal data in text, chosen by boosted trees among overlapping candidates.

Patterns with exact checks find e-mail addresses, IP addresses, payment cards
and phone numbers.  Wider generators propose spans that merely look alike, such
as spelled-out addresses or numbers without a country code.  Boosted trees learn
from the format and the surrounding words which proposals resemble checked
finds, and a threshold calibrated on held-out proposals selects the rest.

Everything runs as Spark expressions inside the row; no text is shuffled, only the numbers that describe proposals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import saved

KINDS = ("email", "ip", "card", "phone", "address", "number")
CHECKED = 4
ADDRESS, NUMBER = 4, 5
#: Each pattern starts where the characters before it cannot belong to it, so no run of text is tried twice.
PATTERNS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++"
    r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    r"(?<![0-9+(])[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
)
BYTE = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
#: Words shortly before a span that tell what it is.
CONTEXT = {"says_phone": "(?i)tel|phone|call|mobil|fax", "says_mail": "(?i)mail|contact|write",
           "says_card": "(?i)card|visa|credit|account|iban", "says_code": "(?i)hash|version|isbn|order|commit|serial"}
CONTEXT_LENGTH = 30
#: Characters of text whose checked spans are looked through for each proposal.
BLOCK_LENGTH = 1024
#: Matches that are collected together.
RUN = 128
SPAN = "struct<start: bigint, kind: int, end: bigint>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    def term(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, term), F.lit(0), lambda a, b: a + b) % 10 == 0


def holds(kind: int, found: Column) -> Column:
    """The exact check of a matched string; proposals have none."""
    if kind == 1:
        return F.forall(F.split(found, r"\."), lambda part: part.rlike(BYTE))
    if kind == 2:
        return let(digits_of(found), lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d)).otherwise(False))
    if kind == 3:
        return F.length(digits_of(found)).between(9, 15)
    return F.lit(True)


def matches(text: Column, kind: int) -> Column:
    """Spans of a pattern's matches in code points, end exclusive, without those that fail the check."""
    pattern = PATTERNS[kind]

    def state(end: Column, spans: Column, kind_of_spans: str) -> Column:
        return F.struct(end.cast("long").alias("end"), spans.cast(kind_of_spans).alias("spans"))

    def placed(found: Column, gaps: Column) -> Column:
        def add(seen: Column, i: Column) -> Column:
            begin = seen["end"] + F.get(gaps, i)
            end = begin + F.length(F.get(found, i))
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
            return state(end, F.when(holds(kind, F.get(found, i)), F.array_append(seen["spans"], span))
                         .otherwise(seen["spans"]), f"array<{SPAN}>")

        # An array is copied whenever it grows, so many matches are collected in short runs.
        def add_run(seen: Column, run: Column) -> Column:
            places = F.sequence(run * RUN, F.least(run * RUN + RUN, F.size(found)) - 1)
            return let(F.aggregate(places, state(seen["end"], F.array(), f"array<{SPAN}>"), add), lambda last: state(
                last["end"], F.array_append(seen["spans"], last["spans"]), f"array<array<{SPAN}>>"))

        runs = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / RUN).cast("int"))
        return F.when(F.size(found) > 0, F.flatten(F.aggregate(
            runs, state(F.lit(0), F.array(), f"array<array<{SPAN}>>"), add_run)["spans"])
                      ).otherwise(F.array().cast(f"array<{SPAN}>"))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: let(
        F.transform(F.split(text, pattern, -1), F.length), lambda gaps: placed(found, gaps)))


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def features(found: Column, before: Column, kind: Column) -> dict[str, Column]:
    """Numbers that describe the format of a span and the words before it.

    The signs that the checks ask for, such as ``@`` and ``+``, are left out:
    the trees are to find what looks like a checked span without them.
    """
    count = lambda symbols: F.length(F.regexp_replace(found, f"[^{symbols}]", ""))
    return {k: v.cast("double") for k, v in {
        "kind": kind, "length": F.length(found), "digits": count("0-9"), "dots": count("."), "gaps": count(" -"),
        "joined": before.rlike("[A-Za-z0-9]$"),
        **{name: before.rlike(words) for name, words in CONTEXT.items()}}.items()}


def by_block(spans: Column, length: Column) -> Column:
    """For each block of the text, the spans that reach into it."""
    return F.transform(F.sequence(F.lit(0).cast("bigint"), F.floor(length / BLOCK_LENGTH)), lambda b: F.filter(
        spans, lambda s: (s["start"] < (b + 1) * BLOCK_LENGTH) & (s["end"] > b * BLOCK_LENGTH)))


def described(text: Column, span: Column, blocks: Column) -> Column:
    """A proposed span with its features and whether a checked span, of those ``by_block``, overlaps it."""
    block = lambda at: F.floor(at / BLOCK_LENGTH).cast("int")
    near = F.slice(blocks, block(span["start"]) + 1, block(span["end"]) - block(span["start"]) + 1)
    first = F.greatest(span["start"] - CONTEXT_LENGTH, F.lit(0))
    context = (span["start"] - first).cast("int")
    # The text is cut once for each span, and everything else is told from the piece.
    piece = F.substring(text, (first + 1).cast("int"), (span["end"] - first).cast("int"))
    return let(piece, lambda cut: F.struct(
        span["start"].alias("start"), span["end"].alias("end"),
        F.exists(near, lambda spans: F.exists(spans, lambda c: overlaps(c, span))).alias("known"),
        *(v.alias(k) for k, v in features(F.substring(cut, context + 1, F.length(cut)), F.left(cut, context),
                                          span["kind"]).items())))


def candidates(docs: DataFrame, text: str) -> DataFrame:
    """Add ``checked`` spans and ``proposed`` ones, each with its features and whether a checked span overlaps it."""
    whole = F.coalesce(F.col(text), F.lit(""))
    any_of = lambda kinds: F.when(whole.rlike("[0-9@]|[(\\[]at[)\\]]"), F.array_sort(
        F.concat(*(matches(whole, k) for k in kinds)))).otherwise(F.array().cast(f"array<{SPAN}>"))
    docs = docs.withColumn("checked", any_of(range(CHECKED)))
    return docs.withColumn("proposed", let(F.col("checked"), lambda checked: let(
        by_block(checked, F.length(whole)), lambda blocks: F.transform(
            any_of((ADDRESS, NUMBER)), lambda s: described(whole, s, blocks)))))


def tree_score(node, x: Column, names: list[str]) -> Column:
    """The prediction of one regression tree as a Spark expression over the fields of ``x``."""
    if not node.subtreeDepth():
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(x[names[split.featureIndex()]] <= float(split.threshold()), tree_score(node.leftChild(), x, names)
                  ).otherwise(tree_score(node.rightChild(), x, names))


def boosted_score(proposals: DataFrame, trees: int = 8, depth: int = 3) -> Callable[[Column], Column] | None:
    """Fit boosted trees on labelled proposals; returns their score as an expression, or None without both labels."""
    names = [c for c in proposals.columns if c not in ("start", "end", "known", "order")]
    labelled = proposals.withColumn("label", F.col("known").cast("double"))
    if labelled.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    table = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, minInstancesPerNode=10, seed=1).fit(table)
    roots = [(w, tree._call_java("rootNode")) for w, tree in zip(model.treeWeights, model.trees)]
    return lambda x: sum((w * tree_score(root, x, names) for w, root in roots), F.lit(0.0))


def calibrated_threshold(scored: DataFrame, least_precision: float) -> float | None:
    """Lowest score from which at least ``least_precision`` of the held-out proposals are known.

    It lies halfway to the next lower score that was seen, so that a proposal
    between the two goes with the nearer one.
    """
    rows = scored.groupBy((F.floor(F.col("score") * 100) / 100).alias("score")).agg(
        F.sum(F.col("known").cast("int")).alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect()
    right = total = 0
    threshold = None
    for r, lower in zip(rows, [*rows[1:], None]):
        right, total = right + r["right"], total + r["all"]
        if (right + 1) / (total + 2) >= least_precision:
            threshold = (r["score"] + lower["score"]) / 2 if lower else r["score"]
    return threshold


def personal_spans(docs: DataFrame, text: str, sample: int = 10_000, least_precision: float = 0.95) -> DataFrame:
    """Add ``spans`` (start, kind, end), sorted: all checked finds and the proposals that the trees select.

    Proposals with the same text and the same words before it count once, so
    copied documents carry no extra weight.  The trees are fitted on up to
    ``sample`` of them, chosen by a hash from one half; the threshold is
    calibrated on all others.  Null and empty texts have no spans.  Columns named ``spans``,
    ``checked`` or ``proposed`` are replaced; only ``spans`` is kept.
    """
    found = candidates(docs, text)
    whole = F.col(text)
    before = F.greatest(F.col("proposal.start") - CONTEXT_LENGTH, F.lit(0))
    seen = F.substring(whole, (before + 1).cast("int"), (F.col("proposal.end") - before).cast("int"))
    proposals = saved(candidates(docs.select(text), text).select(text, F.explode("proposed").alias("proposal"))
                      .select(F.struct("proposal.*").dropFields("start", "end").alias("x"),
                              F.xxhash64(seen, "proposal.known", F.col("proposal.end") - F.col("proposal.start")).alias("order"))
                      .groupBy("order").agg(F.first("x").alias("x")).select("x.*", "order"), "proposals")
    fitting = F.pmod("order", F.lit(2)) == 0
    fitted = proposals.where(fitting).orderBy("order").limit(sample)
    fitted = proposals.sparkSession.createDataFrame(fitted.collect(), proposals.schema).coalesce(1)
    last = fitted.agg(F.max("order")).first()[0]
    score = boosted_score(fitted)
    chosen = F.array().cast(f"array<{SPAN}>")
    if score is not None:
        held_out = proposals.where(~fitting | (F.col("order") > last)).withColumn("all", F.struct("*"))
        threshold = calibrated_threshold(held_out.withColumn("score", score(F.col("all"))), least_precision)
        if threshold is not None:
            new = F.filter("proposed", lambda s: ~s["known"] & (score(s) >= threshold))
            chosen = F.transform(new, lambda s: F.struct(s["start"].alias("start"), s["kind"].cast("int").alias("kind"),
                                                         s["end"].alias("end")))
    return found.withColumn("spans", F.array_sort(F.concat("checked", chosen))).drop("checked", "proposed")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``[EMAIL]``; overlapping spans merge into the first."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("out"))

    def add(seen: Column, s: Column) -> Column:
        gap = F.substring(text, (seen["end"] + 1).cast("int"), (s["start"] - seen["end"]).cast("int"))
        new = F.concat(seen["out"], gap, F.get(names, s["kind"]))
        return F.struct(F.greatest(seen["end"], s["end"]).alias("end"),
                        F.when(s["start"] >= seen["end"], new).otherwise(seen["out"]).alias("out"))

    rest = lambda seen: F.concat(seen["out"], F.substring(text, (seen["end"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text)
