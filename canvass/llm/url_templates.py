"""Judge URLs by rules and by path templates learned for each host.

The path templates of a host form a tree. Segments that vary (numbers, dates,
hashes, long slugs) become wildcards by their form. Level by level, a segment
stays literal only where its labelled share differs from that of its siblings
taken together; similar branches merge into a wildcard. A template is rejected
when its labelled purity, smoothed towards its host and the whole table, is too
low.

URLs are counted by host and generalised path first, so the tree is built
from counts and never from the pages of one host in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.columns import ascii_lower
from canvass.session import materialize_table

#: Form of a variable segment and the wildcard it becomes; the first that fits counts.
_VARIABLE = (
    (r"^[0-9]+(\.[a-z]{2,5})?$", "{number}"),
    (r"^[0-9]{4}-[0-9]{2}(-[0-9]{2})?$", "{date}"),
    (r"^(?=.*[0-9])[0-9a-f-]{8,}(\.[a-z]{2,5})?$", "{hash}"),
    (r"^.*[0-9].*$|^.{24,}$", "{slug}"),
)
_ANY = "*"


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the start of a path, such as ``example.org/es/``."""

    site: str
    verdict: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return self.site[len(self.host) :]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return ascii_lower(host), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Site and verdict of the longest rule that fits the host or a parent domain of it."""
    site = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        site = F.when(fits, F.lit(rule.site)).otherwise(site)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return site, verdict


def _shape(path: Column) -> Column:
    """The path's segments by form."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")

    def form(segment: Column) -> Column:
        out = segment
        for pattern, wildcard in reversed(_VARIABLE):
            out = F.when(F.lower(segment).rlike(pattern), F.lit(wildcard)).otherwise(out)
        return out

    return F.transform(segments, form)


def path_templates(
    urls: DataFrame,
    similar_z: float = 2.6,
    prior_weight: float = 8.0,
    min_purity: float = 0.5,
) -> DataFrame:
    """Learn templates from ``urls`` (``host``, ``path``, ``good``: boolean or NULL).

    Returns one row per ``host`` and ``shape`` (path by form) with its
    ``template``, the smoothed ``purity`` of that template and ``accepted``.
    Without any label the purity is one half, which is accepted. Paths of any
    depth are followed for as long as a template holds good and bad ones.
    """
    tree = materialize_table(
        urls.groupBy("host", _shape(F.col("path")).alias("shape"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .withColumn("template", F.lit("")),
        "url-shapes",
    )
    level = 1
    while True:
        deeper = tree.filter(F.size("shape") >= level).groupBy("host", "template")
        # Branches can only differ below a template that holds both labels.
        if deeper.agg(F.sum("good").alias("_good"), F.sum("bad").alias("_bad")).filter("_good > 0 AND _bad > 0").isEmpty():
            break
        segment = F.get("shape", F.lit(level - 1))
        branches = (
            tree.filter(F.size("shape") >= level)
            .groupBy("host", "template", segment.alias("_segment"))
            .agg(F.sum("good").alias("_good"), F.sum("bad").alias("_bad"))
        )
        parents = branches.groupBy("host", "template").agg(
            F.sum("_good").alias("_all_good"), F.sum("_bad").alias("_all_bad")
        )
        # Two shares differ when their gap is many standard errors wide.
        own = F.col("_good") + F.col("_bad")
        rest = F.col("_all_good") + F.col("_all_bad") - own
        pooled = (F.col("_all_good") + 1) / (F.col("_all_good") + F.col("_all_bad") + 2)
        gap = F.abs(
            F.try_divide(F.col("_good"), own)
            - F.try_divide(F.col("_all_good") - F.col("_good"), rest)
        )
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), own) + F.try_divide(F.lit(1), rest)))
        literal = branches.join(parents, ["host", "template"]).filter(gap > similar_z * error)
        kept = literal.select("host", "template", "_segment", F.lit(True).alias("_literal"))
        tree = materialize_table(
            tree.withColumn("_segment", segment)
            .join(kept, ["host", "template", "_segment"], "left")
            .select(
                "host",
                "shape",
                "good",
                "bad",
                F.when(F.col("_segment").isNull(), F.col("template"))
                .when(F.col("_literal") | F.col("_segment").startswith("{"),
                      F.concat("template", F.lit("/"), "_segment"))
                .otherwise(F.concat("template", F.lit("/" + _ANY)))
                .alias("template"),
            ),
            "url-templates",
        )
        level += 1
    below = F.transform(
        F.slice("shape", level, F.greatest(F.size("shape"), F.lit(1))),
        lambda s: F.concat(F.lit("/"), F.when(s.startswith("{"), s).otherwise(_ANY)),
    )
    tree = tree.withColumn("template", F.concat("template", F.array_join(below, "")))
    counts = F.sum("good").alias("_good"), F.sum("bad").alias("_bad")

    def smoothed(towards: Column) -> Column:
        return (F.col("_good") + prior_weight * towards) / (
            F.col("_good") + F.col("_bad") + prior_weight
        )

    overall = tree.agg(*counts).select(smoothed(F.lit(0.5)).alias("_overall"))
    hosts = (
        tree.groupBy("host").agg(*counts).join(F.broadcast(overall))
        .select("host", smoothed(F.col("_overall")).alias("_host"))
    )
    purity = (
        tree.groupBy("host", "template").agg(*counts).join(hosts, "host")
        .select("host", "template", smoothed(F.col("_host")).alias("purity"))
    )
    return tree.join(purity, ["host", "template"]).select(
        "host", "shape", "template", "purity", (F.col("purity") >= min_purity).alias("accepted")
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule], **settings) -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides; the pages that rules decide are also the
    labelled examples of the templates, which decide the rest. A URL that is
    NULL or has no ``://`` has an empty host and path. Repeated rows are
    judged each.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``template`` and ``purity``.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("_ruled"))
    templates = materialize_table(
        path_templates(
            ruled.select("host", "path", (F.col("_ruled") == "allow").alias("good")),
            **settings,
        ),
        "url-verdicts",
    )
    learned = F.when(F.col("accepted"), "allow").otherwise("block")
    return (
        ruled.withColumn("shape", _shape(F.col("path")))
        .join(templates, ["host", "shape"])
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce("_ruled", learned).alias("verdict"), "template", "purity",
        )
    )
