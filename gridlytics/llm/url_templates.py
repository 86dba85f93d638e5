"""URL filtering with rules and learned path templates.

Explicit rules decide the URLs that they fit. Those URLs also serve as labels for a tree of path
templates: per host, path segments that vary from page to page become wildcards, branches whose
labels don't differ from their siblings' are merged, and a template whose labels are almost all
blocked rejects its other URLs too.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Path segments that a template tells apart; what follows counts as one segment.
DEPTH = 3
#: A segment keeps its name if it has so many URLs.
MIN_URLS = 20
#: Two branches differ if their blocked shares are so many standard errors apart.
DIFFERENT = 1.96
#: Labels that the overall share counts for, and the smoothed blocked share that rejects a template.
PRIOR_LABELS, REJECTED = 10, 0.9


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path``) whose host is the URL's or a parent of it, and whose
    path begins the URL's; null if none fits."""
    def fits(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def _templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` and its ``parent`` to rows with ``host`` and ``path``."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", DEPTH)
    rows = urls.withColumn("__segments", segments).withColumn("template", F.col("host")).withColumn("parent", F.col("host"))
    for level in range(DEPTH):
        segment = F.get("__segments", F.lit(level))
        rows = rows.withColumn("__segment", segment)
        named = rows.where(segment.isNotNull()).groupBy("template", "__segment").agg(F.count(F.lit(1)).alias("__n"))
        common = named.where(F.col("__n") >= MIN_URLS).select("template", "__segment", F.lit(True).alias("__common"))
        name = F.when(F.col("__common"), F.col("__segment")).otherwise("*")
        rows = rows.join(common, ["template", "__segment"], "left").withColumn(
            "parent", F.when(F.col("__segment").isNull(), F.col("parent")).otherwise(F.col("template"))).withColumn(
            "template", F.when(F.col("__segment").isNull(), F.col("template")).otherwise(
                F.concat("template", F.lit("/"), name))).drop("__common")
    return rows.drop("__segments", "__segment")


def _purity(labelled: DataFrame) -> DataFrame:
    """Smoothed blocked share of each template from rows with ``template``, ``parent`` and ``blocked`` (0, 1 or null)."""
    sums = lambda prefix: [F.count("blocked").alias(f"{prefix}n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias(f"{prefix}b")]
    own = labelled.groupBy("template", "parent").agg(*sums(""))
    beside = own.groupBy("parent").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    total = own.agg(F.try_divide(F.sum("b"), F.sum("n")).alias("prior"))
    rest_n, rest_b = F.col("all_n") - F.col("n"), F.col("all_b") - F.col("b")
    pooled = F.try_divide(F.col("all_b"), F.col("all_n"))
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), F.col("n")) + F.try_divide(F.lit(1), rest_n)))
    gap = F.abs(F.try_divide(F.col("b"), F.col("n")) - F.try_divide(rest_b, rest_n))
    alike = F.coalesce(gap <= DIFFERENT * error, F.lit(False))
    n, b = F.when(alike, F.col("all_n")).otherwise(F.col("n")), F.when(alike, F.col("all_b")).otherwise(F.col("b"))
    prior = F.coalesce("prior", F.lit(0.5))
    return own.join(beside, "parent").join(F.broadcast(total)).select(
        "template", ((b + PRIOR_LABELS * prior) / (n + PRIOR_LABELS)).alias("blocked_share"))


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """Allow or block the URLs of ``pages`` (page_id, url).

    ``labelled`` (url, blocked) may give URLs that are known to be good (0) or bad (1); their templates
    learn from them as from those that the rules decide.

    ``rules`` maps ``host/path`` to allow or block. Returns (page_id, host, path, rule, verdict,
    template, blocked_share). A null URL, or one without ``://``, has an empty host and path, fits no
    rule and is judged with others of its kind. Repeated rows are returned as often as they occur;
    other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    rows = rows.withColumn("__verdict", by_rule).withColumn("blocked", (by_rule == "block").cast("int")).withColumn("__known", F.lit(False))
    if labelled is not None:
        known = labelled.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("int").alias("blocked"), F.lit(True).alias("__known"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    rows = _templates(rows)
    judged = rows.where(~F.col("__known")).join(_purity(rows), "template", "left")
    learned = F.when(F.col("blocked_share") >= REJECTED, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("__verdict", learned).alias("verdict"), "template", "blocked_share")
