"""URL filter: rules first, then trust that spreads along links between hosts.

Trust starts at hosts whose pages the rules allow and follows their links (personalised PageRank).
Distrust starts at hosts whose pages the rules block and runs against the links, to the hosts that
point there.  A page without a rule gets the verdict of its host.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklake.session import output_path

DAMPING = 0.85
#: Steps between two tests whether the spread has ended.
STEPS_PER_TEST = 4
#: The spread ends when no score has grown by more than this share of itself since the last test.
TOLERANCE = 1e-4
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column | str) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does.

    A rule is ``host/path`` with a verdict.  It fits its host and all subdomains where the url's path
    starts with the rule's.
    """
    none = F.lit(None).cast("struct<rule string, verdict string>")
    branches = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        site, slash, start = rule.partition("/")
        branches.append(((F.concat(F.lit("."), host).endswith("." + site) & path.startswith(slash + start)),
                         F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*(F.when(fits, value) for fits, value in branches), none)


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target``, ``links``: counted links between different hosts in the pages' html."""
    target = F.explode(F.regexp_extract_all("html", F.lit(r"(?i)<a\s[^>]*?href\s*=\s*[\"']?(\w+://[^\s\"'>]+)"), F.lit(1)))
    found = pages.select(url_host("url").alias("source"), target.alias("link"))
    return (found.select("source", url_host("link").alias("target"))
            .where("source != target and source != '' and target != ''")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Scores of all hosts reached: ``side`` (``trust`` or ``distrust``), ``host``, ``score``.

    ``seeds`` has ``side``, ``host`` and ``score``; each side's seeds add up to 1.  Both sides advance
    in one job, distrust on reversed links.  A step passes on only what the step before has added, and
    writes it to the shared folder; a host's score is the sum over all steps.  Contributions are added up
    in each task before they are shuffled, so a host that everybody links to does not fill one task.
    A host that was just reached has grown by its whole score, so the spread goes on until every host
    that can be reached has its score, however far from a seed it is.
    """
    both = reduce(DataFrame.unionByName, (
        links.select(F.lit(side).alias("side"), F.col(a).alias("host"), F.col(b).alias("to"), "links")
        for side, a, b in (("trust", "source", "target"), ("distrust", "target", "source"))))
    out = both.groupBy("side", "host").agg(F.sum("links").alias("all_links"))
    path = output_path(seeds.sparkSession, "url_trust")
    (both.join(out, ["side", "host"]).select("side", "host", "to", (DAMPING * F.col("links") / F.col("all_links")).alias("share"))
     .write.parquet(f"{path}/edges"))
    edges, read = seeds.sparkSession.read.parquet(f"{path}/edges"), seeds.sparkSession.read.schema("side string, host string, score double")
    seeds.select("side", "host", ((1 - DAMPING) * F.col("score")).alias("score")).write.parquet(f"{path}/steps/step=0")
    for step in count(1):
        added = read.parquet(f"{path}/steps/step={step - 1}")
        (added.join(edges, ["side", "host"]).groupBy("side", F.col("to").alias("host")).agg(F.sum(F.col("score") * F.col("share")).alias("score"))
         .write.parquet(f"{path}/steps/step={step}"))
        if step % STEPS_PER_TEST == 0:
            steps = seeds.sparkSession.read.schema("side string, host string, score double, step int").parquet(f"{path}/steps")
            recent = F.sum(F.when(F.col("step") > step - STEPS_PER_TEST, F.col("score")))
            scores = steps.groupBy("side", "host").agg(F.sum("score").alias("score"), recent.alias("recent"))
            if scores.where(F.col("recent") > TOLERANCE * F.col("score")).isEmpty():
                return scores.drop("recent")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], threshold: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``, ``html``).

    Adds nothing to the rows' order or number.  Returns ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict`` (``allow`` or ``block``), ``trust`` and ``distrust``.  Without a rule, a host is blocked if
    distrust makes up more than ``threshold`` of its whole score; a host that no score reaches, and a
    url without a host, is allowed.
    """
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    ruled = parts.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    counted = (ruled.where("found is not null").groupBy("host", F.col("found.verdict").alias("verdict"))
               .agg(F.count(F.lit(1)).alias("pages")).checkpoint())
    totals = counted.groupBy("verdict").agg(F.sum("pages").alias("all_pages"))
    seeds = counted.join(totals, "verdict").select(
        F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("side"), "host",
        (F.col("pages") / F.col("all_pages")).alias("score"))
    scores = spread(seeds, host_links(pages))
    by_host = scores.groupBy("host").agg(*(
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col("score"))), F.lit(0.0)).alias(side)
        for side in ("trust", "distrust")))
    doubtful = F.coalesce(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust")), F.lit(False))
    return ruled.join(by_host, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(doubtful, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
