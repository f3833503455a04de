"""URL verdicts from host rules and a tree of path templates.

Where a written rule fits, the longest one decides.  The ruled URLs also label
path templates: per host, variable path segments become wildcards, branches
whose labels do not differ are merged, and a template is rejected when the
smoothed share of blocked URLs in it is high.  URLs without a rule take the
verdict of their template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Segments that number or name single pages: digits with an optional suffix, and long hexadecimal strings.
VARIABLE = r"(?i)^([0-9]+(\.[a-z]+)?|[0-9a-f-]{16,})$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the path, query or fragment, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The part between the host and the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` to verdict) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the
    rule's.  Every row tries every rule: the list is one that people write.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        name, _, start = rule.partition("/")
        inside = (host == name) | F.endswith(host, F.lit(f".{name}"))
        fits = F.when(inside & F.startswith(path, F.lit(f"/{start}")), rule).otherwise(fits)
    return fits


def purity(blocked: Column, labelled: Column, prior: float, strength: float) -> Column:
    """Share of blocked URLs, drawn towards ``prior`` as if by ``strength`` more labels."""
    return (blocked + strength * prior) / (labelled + strength)


def template_purity(urls: DataFrame, support: int = 5, strength: float = 4.0, alike: float = 1.96,
                    least_branches: int = 3) -> DataFrame:
    """Smoothed share of blocked URLs for each ``host, segments`` of ``urls``.

    ``urls`` has ``host``, ``segments`` (array) and ``blocked`` (null where
    unlabelled).  A segment seen in fewer than ``support`` URLs at its place in
    the host becomes a wildcard.  Branches that differ in their last fixed
    segment are merged when the share of each lies within ``alike`` standard
    errors of their common share; a branch without labels joins them only when
    ``least_branches`` labelled ones agree, as the segment then is a variable.
    """
    paths = urls.groupBy("host", "segments").agg(
        F.count("*").alias("urls"), F.count("blocked").alias("labelled"),
        F.coalesce(F.sum(F.col("blocked").cast("int")), F.lit(0)).alias("blocked"))
    places = paths.select("host", "segments", "urls", F.posexplode_outer("segments").alias("place", "segment"))
    common = places.groupBy("host", "place", "segment").agg((F.sum("urls") >= support).alias("fixed"))
    kept = F.struct("place", F.when(F.col("fixed"), F.col("segment")).otherwise("*").alias("segment"))
    named = (places.join(common, ["host", "place", "segment"]).groupBy("host", "segments")
             .agg(F.array_sort(F.collect_list(kept))["segment"].alias("template")))
    paths = paths.join(named, ["host", "segments"], "left").withColumn("template", F.coalesce("template", F.array()))

    last_fixed = F.size("template") - F.array_position(F.reverse(F.transform("template", lambda s: s != "*")), True)
    branch = F.when(F.exists("template", lambda s: s != "*"),
                    F.transform("template", lambda s, i: F.when(i == last_fixed, "*").otherwise(s))
                    ).otherwise(F.col("template"))
    templates = (paths.groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in ("labelled", "blocked")))
                 .withColumn("branch", branch))
    siblings = templates.where("labelled > 0").groupBy("host", "branch").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"), F.count("*").alias("branches"),
        F.min(F.col("blocked") / F.col("labelled")).alias("low"), F.max(F.col("blocked") / F.col("labelled")).alias("high"))
    total = urls.agg(F.avg(F.col("blocked").cast("double"))).first()[0] or 0.0
    share = F.col("all_blocked") / F.col("all_labelled")
    error = F.sqrt(share * (1 - share) / F.col("labelled"))
    similar = F.when(F.col("labelled") > 0, F.abs(F.col("blocked") / F.col("labelled") - share) <= alike * error
                     ).otherwise((F.col("branches") >= least_branches) & (F.col("high") - F.col("low") < 0.1))
    merged = templates.join(siblings, ["host", "branch"], "left").withColumn("merged", F.coalesce(similar, F.lit(False)))
    judged = merged.select("host", F.col("template").alias("template"), purity(
        F.when(F.col("merged"), F.col("all_blocked")).otherwise(F.col("blocked")),
        F.when(F.col("merged"), F.col("all_labelled")).otherwise(F.col("labelled")), total, strength).alias("purity"),
        F.concat(F.lit("/"), F.array_join(F.when(F.col("merged"), F.col("branch")).otherwise(F.col("template")), "/"))
        .alias("shown"))
    return paths.select("host", "segments", "template").join(judged, ["host", "template"]).select(
        "host", "segments", F.col("shown").alias("template"), "purity")


def judged(pages: DataFrame, url: str, rules: dict[str, str], reject_from: float = 0.9) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``purity`` to every row.

    Columns of these names are replaced.  A null url, or one without ``://``,
    has an empty host and path and no rule; it is judged by the template of
    such urls, which nothing labels, and so allowed.  Repeated rows each count.
    """
    names = ["host", "path", "rule", "verdict", "template", "purity"]
    link = F.col(url)
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                           lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))
    own = pages.withColumn("_url", link).drop(*names).withColumns(
        {"host": host_of(F.col("_url")), "path": path_of(F.col("_url"))}).drop("_url")
    verdicts = F.create_map(*(F.lit(v) for rule in rules.items() for v in rule))
    own = own.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumns(
        {"_ruled": verdicts[F.col("rule")], "segments": segments})
    found = template_purity(own.select("host", "segments", (F.col("_ruled") == BLOCK).alias("blocked")))
    return (own.join(found, ["host", "segments"], "left").withColumn("verdict", F.coalesce(
        "_ruled", F.when(F.col("purity") >= reject_from, BLOCK).otherwise(ALLOW))).drop("_ruled", "segments"))
