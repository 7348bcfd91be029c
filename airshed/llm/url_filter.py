"""URL filtering by explicit rules, falling back to path templates learned per host.

Each host's paths form a tree. Segments that look like numbers or ids become placeholders. Then, level
by level, a branch keeps its segment only if its labels differ significantly from its siblings'. All
others merge into one ``*`` branch, subtrees included. A template is blocked when its bad-label rate,
smoothed towards the crawl-wide rate, reaches a threshold.
"""

import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm import quality
from airshed.llm.frames import stored
from airshed.operators.skew import LookupTable, join_groups

MAX_DEPTH = 8
MIN_SUPPORT = 5
CRITICAL_CHI_SQUARED = 10.83  # One degree of freedom, p = 0.001.
PRIOR_WEIGHT = 5.0
MIN_PURITY = 0.7

# A hash or UUID at the start of a segment: 16 or more hexadecimal digits and hyphens, but not a plain number.
LONG_ID_PATTERN = r"(?<=/)(?![0-9]++(?![^/.]))(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{16,}+"

# Matches boilerplate elements with their content, then any remaining tags and HTML entities.
BOILERPLATE_PATTERN = r"(?is)<(script|style|title|nav|header|footer|aside)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"
LOW_QUALITY_BODY_RULES = ("too_short", "symbols", "shouting")
MIN_BODY_DUPLICATES = 3


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, without the query string or fragment. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _root_template_columns(url: Column, max_depth: int) -> list[Column]:
    """Return ``host``, normalised ``segments`` and an empty ``template``. The last segment holds any deeper levels."""
    path = F.regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    without_ids = F.regexp_replace(path, LONG_ID_PATTERN, "{id}")
    masked_path = F.regexp_replace(without_ids, r"[0-9]+", "{n}")
    segments = F.slice(F.split(masked_path, "/", max_depth + 1), 2, max_depth)
    return [
        extract_host(url).alias("host"),
        segments.alias("segments"),
        F.lit("").alias("template"),
    ]


def _extend_templates(
    df: DataFrame, depth: int, significant_branches: LookupTable
) -> DataFrame:
    """Append the next segment to each ``template`` if it is a significant branch, otherwise append ``*``."""
    with_segment = df.withColumn("segment", F.get("segments", depth))
    joined = significant_branches.join(
        with_segment, ["host", "template", "segment"], "left"
    )
    next_segment = F.when(F.col("is_distinct"), F.col("segment")).when(
        F.col("segment").isNotNull(), "*"
    )
    return joined.withColumn(
        "template", F.concat_ws("/", "template", next_segment)
    ).drop("segment", "is_distinct")


def _sum_label_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("labelled", "bad")]


def _find_significant_branches(
    paths: DataFrame, depth: int, min_support: int
) -> DataFrame:
    """Return the branches at ``depth`` whose bad-label rate differs from their siblings' by a chi-squared test."""
    paths_at_depth = paths.filter(F.size("segments") > depth)
    branches = paths_at_depth.groupBy(
        "host", "template", F.get("segments", depth).alias("segment")
    ).agg(*_sum_label_counts())
    parents = branches.groupBy("host", "template").agg(
        F.sum("labelled").alias("total"),
        (F.sum("bad") / F.sum("labelled")).alias("rate"),
        F.count("*").alias("size"),
    )
    n_labelled = F.col("labelled")
    rate = F.col("rate")
    variance = n_labelled * rate * (1 - rate) * (1 - n_labelled / F.col("total"))
    chi_squared = F.try_divide((F.col("bad") - n_labelled * rate) ** 2, variance)
    candidates = join_groups(
        branches.filter(n_labelled >= min_support), parents, ["host", "template"]
    )
    significant = candidates.filter(chi_squared > CRITICAL_CHI_SQUARED)
    return significant.selectExpr("host", "template", "segment", "true AS is_distinct")


@dataclass(frozen=True)
class TemplateTree:
    """Lookup tables for the significant branches at each level and for each template's ``purity``."""

    levels: Sequence[LookupTable]
    templates: LookupTable
    max_depth: int


def learn_templates(
    labels: DataFrame,
    min_support: int = MIN_SUPPORT,
    prior_weight: float = PRIOR_WEIGHT,
    max_depth: int = MAX_DEPTH,
) -> TemplateTree:
    """Build a template tree per host from every ``url`` with a non-null ``is_bad``. Each row counts as one label."""
    observations = labels.filter(F.col("is_bad").isNotNull()).select(
        *_root_template_columns(F.col("url"), max_depth),
        F.lit(1).alias("labelled"),
        F.col("is_bad").cast("int").alias("bad"),
    )
    paths = stored(
        observations.filter("host != ''")
        .groupBy("host", "template", "segments")
        .agg(*_sum_label_counts())
    )
    n_levels, prior = paths.agg(
        F.max(F.size("segments")), F.sum("bad") / F.sum("labelled")
    ).first()

    levels = []
    for depth in range(n_levels or 0):
        levels.append(
            LookupTable(_find_significant_branches(paths, depth, min_support))
        )
        paths = stored(_extend_templates(paths, depth, levels[-1]))
    purity = (F.col("bad") + prior_weight * (prior or 0)) / (
        F.col("labelled") + prior_weight
    )
    templates = (
        paths.groupBy("host", "template")
        .agg(*_sum_label_counts())
        .withColumn("purity", purity)
    )
    return TemplateTree(levels, LookupTable(templates), max_depth)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = (
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def judge_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    min_purity: float = MIN_PURITY,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict``.

    The longest matching rule takes precedence, and ties resolve to block. If no rule matches, a URL is blocked
    when its template's purity is at least ``min_purity``. Unlabelled templates have a null purity and are allowed,
    as are URLs that are null or lack ``://``. Duplicate rows get the same verdict. Input columns pass through
    unless their names collide with the output columns. URLs are never truncated.
    """
    df = pages.select(
        F.struct("*").alias("page"),
        *_root_template_columns(F.col("url"), tree.max_depth),
    )
    for depth, level in enumerate(tree.levels):
        df = _extend_templates(df, depth, level)
    wildcard_suffix = F.repeat(F.lit("/*"), F.size("segments") - len(tree.levels))
    df = df.withColumn("template", F.concat("template", wildcard_suffix))
    df = tree.templates.join(df, ["host", "template"], "left")

    df = df.withColumn("path", extract_path(F.col("page.url")))
    rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    template_verdict = F.when(F.col("purity") >= min_purity, "block").otherwise("allow")
    df = df.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], template_verdict)}
    )
    result_cols = ["host", "path", "template", "purity", "rule", "verdict"]
    passthrough_cols = (
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in result_cols
    )
    return df.select(*passthrough_cols, *result_cols)


def generate_weak_labels(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``is_bad`` for each page of an unlabelled crawl, based on content and never on URL patterns.

    A page is bad if its body fails a quality rule, or is shared by at least three pages with more than one URL.
    Pages are never truncated, and pages with a null ``html`` get a null label.
    """

    def assess_body(body: Column) -> Column:
        is_low_quality = reduce(
            operator.or_, (quality.RULES[name](body) for name in LOW_QUALITY_BODY_RULES)
        )
        return F.struct(
            F.when(body.isNotNull(), is_low_quality).alias("is_poor"),
            F.xxhash64(body).alias("digest"),
        )

    body_text = F.regexp_replace("html", BOILERPLATE_PATTERN, " ")
    bodies = stored(
        pages.select("url", F.inline(F.transform(F.array(body_text), assess_body)))
    )
    url_hash = F.xxhash64("url")
    body_counts = (
        bodies.filter("NOT is_poor")
        .groupBy("digest")
        .agg(
            F.count("*").alias("size"),
            (F.min(url_hash) < F.max(url_hash)).alias("is_repeated"),
        )
    )
    duplicates = stored(
        body_counts.filter(
            F.col("is_repeated") & (F.col("size") >= MIN_BODY_DUPLICATES)
        )
    )
    joined = join_groups(bodies.filter("NOT is_poor"), duplicates, ["digest"], "left")
    return joined.selectExpr("url", "size IS NOT NULL AS is_bad").union(
        bodies.filter("is_poor IS NOT FALSE").select("url", "is_poor")
    )


def evaluate_holdout_accuracy(
    labels: DataFrame, min_purity: float = MIN_PURITY
) -> DataFrame:
    """Train on 75% of the URLs and return one row of holdout metrics. Ratios with a zero denominator are null."""
    valid_labels = stored(labels.select("url", "is_bad").dropna())
    is_held_out = F.crc32("url") % 4 == 0
    predictions = judge_urls(
        valid_labels.filter(is_held_out),
        learn_templates(valid_labels.filter(~is_held_out)),
        min_purity=min_purity,
    )
    counts = predictions.selectExpr(
        "count(*) AS n_pages",
        "count_if(is_bad) AS n_bad",
        "count_if(verdict = 'block') AS n_blocked",
        "count_if(is_bad AND verdict = 'block') AS n_caught",
    )
    metrics = {
        "precision": F.try_divide("n_caught", "n_blocked"),
        "recall": F.try_divide("n_caught", "n_bad"),
    }
    return counts.withColumns(metrics)
