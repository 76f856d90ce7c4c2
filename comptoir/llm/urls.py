"""Judge web addresses by rules, and where no rule fits by the templates of their host's paths.

The paths of a host form a tree of segments. Segments that few of the host's
pages have at their level (numbers, titles, dates) become a wildcard, which
makes them one branch. A branch keeps its name in the template if its pages are
judged otherwise than its siblings', or if only one of the two is judged at all;
branches that don't differ are merged into a wildcard. Pages that a rule judges
are the labelled examples. A template is rejected if, smoothed towards its host
and all hosts, nearly all of its labelled pages are blocked.

All levels of the tree are counted at once, so deep paths need no more steps
than short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.lookups import look_up
from comptoir.sources.warehouse import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty if it is NULL or has no ``://``."""
    start = F.locate("://", url) + 3
    rest = F.when(start > 3, F.substring(url, start, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Number of the longest rule that fits, or NULL.

    A rule is a host, with all its subdomains, and the start of a path.
    """
    fits = []
    for number in sorted(range(len(rules)), key=lambda k: -len(rules[k][0])):
        rule_host, slash, rule_path = rules[number][0].partition("/")
        same = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(same & path.startswith(slash + rule_path), F.lit(number)))
    return F.coalesce(*fits, F.lit(None).cast("int"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    least_share: float = 0.05,
    purity: float = 0.8,
    weight: float = 10.0,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, blocked_share)`` for every page.

    ``rules`` are pairs like ``("example.org/en/", "allow")``. ``rule`` is the one
    that decided, or NULL. Otherwise the page is blocked if its template's
    smoothed share of blocked pages is at least ``purity``. A segment needs
    ``least_share`` of its host's pages at its level to keep its name; ``weight``
    is the number of pages that the host's share counts for in smoothing. In the
    host's share unjudged pages count as not blocked, so a template without any
    judged page is blocked only if nearly all of its host is.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    names = F.array(*(F.lit(rule) for rule, _ in rules), F.lit(None).cast("string"))
    verdicts = F.array(*(F.lit(verdict) for _, verdict in rules), F.lit(None).cast("string"))
    judged = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("_rule", F.coalesce(fitting_rule(F.col("host"), F.col("path"), rules), F.lit(len(rules))))
        .withColumn("rule", F.get(names, F.col("_rule")))
        .withColumn("_verdict", F.get(verdicts, F.col("_rule")))
        .withColumn("path_key", F.xxhash64("path"))
    )
    paths = judged.groupBy("host", "path_key").agg(
        F.first("path").alias("path"),
        F.count("*").alias("n"),
        F.count("_verdict").alias("labelled"),
        F.count_if(F.col("_verdict") == BLOCK).alias("blocked"),
    )
    paths = stored(paths, "paths")
    counted = stored(
        paths.drop("path").join(path_templates(paths, least_share), ["host", "path_key"], "left").withColumn("template", F.coalesce("template", F.lit(""))),
        "path-templates",
    )

    n, blocked = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "blocked"))).first()
    everywhere = (blocked + 1) / (n + 2)
    hosts = counted.groupBy("host").agg(((F.sum("blocked") + weight * everywhere) / (F.sum("n") + weight)).alias("_host_share"))
    templates = (
        counted.groupBy("host", "template")
        .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
        .join(hosts, "host")
        .select("host", "template", ((F.col("blocked") + weight * F.col("_host_share")) / (F.col("labelled") + weight)).alias("blocked_share"))
    )
    found = look_up(counted.select("host", "path_key", "template"), stored(templates, "templates"), ["host", "template"], spread_by=["path_key"])
    by_template = F.when(F.col("blocked_share") >= purity, BLOCK).otherwise(ALLOW)
    return look_up(judged, stored(found, "judged-paths"), ["host", "path_key"], spread_by=["page_id"]).select(
        "page_id", "host", "path", "rule", F.coalesce("_verdict", by_template).alias("verdict"), "template", "blocked_share"
    )


def path_templates(paths: DataFrame, least_share: float) -> DataFrame:
    """``(host, path_key, template)`` of all paths that have a segment.

    ``paths`` has one row for each path of a host, with its number of pages
    ``n``, how many of them are ``labelled`` and how many ``blocked``.
    """
    counts = ("n", "labelled", "blocked")
    segments = F.filter(F.split("path", "/"), lambda x: x != "")
    steps = paths.select("host", "path_key", *counts, F.posexplode(segments).alias("level", "segment"))

    held = steps.groupBy("host", "level", "segment").agg(F.sum("n").alias("n"))
    levels = held.groupBy("host", "level").agg(F.sum("n").alias("all_n"))
    frequent = held.join(levels, ["host", "level"]).where(F.col("n") >= least_share * F.col("all_n"))
    frequent = stored(frequent.select("host", "level", "segment", F.col("segment").alias("name")), "frequent-segments")

    # A branch is known by the combined hashes of its steps from the root, each with its level.
    upwards = Window.partitionBy("host", "path_key").orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (
        look_up(steps, frequent, ["host", "level", "segment"], spread_by=["path_key"])
        .withColumn("_step", F.xxhash64("level", "name"))
        .withColumn("branch", F.bit_xor("_step").over(upwards))
        .withColumn("parent", F.col("branch").bitwiseXOR(F.col("_step")))
    )
    steps = stored(steps.select("host", "path_key", *counts, "level", "name", "parent", "branch"), "path-steps")

    branches = steps.groupBy("host", "parent", "branch", "name").agg(*(F.sum(c).alias(c) for c in counts))
    parents = branches.groupBy("host", "parent").agg(*(F.sum(c).alias(f"all_{c}") for c in counts))
    apart = branches.join(parents, ["host", "parent"]).where(F.col("name").isNotNull() & _differs())
    named = stored(apart.select("host", "branch", F.lit(True).alias("named")), "named-branches")
    step = F.when(F.col("named"), F.concat(F.lit("/"), "name")).otherwise("/*")
    in_order = F.array_sort(F.collect_list(F.struct("level", step.alias("step"))))
    return (
        look_up(steps.select("host", "path_key", "level", "name", "branch"), named, ["host", "branch"], spread_by=["path_key"])
        .groupBy("host", "path_key")
        .agg(F.array_join(F.transform(in_order, lambda x: x["step"]), "").alias("template"))
    )


def _differs() -> Column:
    """Whether a branch is judged otherwise than its siblings, or only one of the two is judged.

    Shares differ if they are two standard errors apart, counting one more page of either kind.
    """
    labelled, blocked = F.col("labelled"), F.col("blocked")
    others_labelled, others_blocked = F.col("all_labelled") - labelled, F.col("all_blocked") - blocked
    share, others = (blocked + 1) / (labelled + 2), (others_blocked + 1) / (others_labelled + 2)
    error = F.sqrt(share * (1 - share) / (labelled + 2) + others * (1 - others) / (others_labelled + 2))
    one_judged = (labelled == 0) != (others_labelled == 0)
    return (F.col("all_n") > F.col("n")) & (one_judged | (F.abs(share - others) > 2 * error))
