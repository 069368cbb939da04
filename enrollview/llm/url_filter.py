"""Judge urls by rules for hosts and paths, and by learned templates of paths.

Each host gets a tree of path templates. A segment that few urls of a branch
share becomes a wildcard unless its labelled pages differ from the others, sibling branches with similar shares of bad pages are
merged, and a branch is blocked if the smoothed share of good pages among its
labelled ones is too low.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollview.session import stored

ALLOW, BLOCK = "allow", "block"
WILDCARD, TAIL = "*", "**"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for ``site``: a host with its subdomains and the start of a path, such as ``example.org/fr/``."""

    verdict: str
    site: str

    def fits(self) -> Column:
        host, _, path = self.site.partition("/")
        of_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return of_host & F.col("path").startswith(f"/{path}")


@dataclass(frozen=True)
class TemplateSettings:
    """How templates are built and judged.

    A segment stays in a template if at least ``min_urls`` urls have it, and these
    are ``min_share`` of its branch or have another share of bad pages than the
    rest of the branch, by ``min_z`` standard errors. Segments after the first ``depth`` form one wildcard.
    A branch is merged with its siblings unless their shares of bad pages differ
    by ``min_z`` standard errors. Every branch starts with ``prior_pages`` pages
    of the average share and is blocked below ``min_purity`` good pages.
    """

    min_urls: int = 5
    min_share: float = 0.02
    depth: int = 4
    min_z: float = 3.0
    prior_pages: float = 10.0
    min_purity: float = 0.5


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path`` (up to ``?`` or ``#``); both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, pattern, 2)})


def _difference(n: Column, n_bad: Column, all_n: Column, all_bad: Column, average: Column | float) -> tuple[Column, Column]:
    """How far the share of bad pages in a part of a branch is from that in the rest, and the standard error of this."""
    # Both shares have one page of the average added.
    others = all_n - n + 1
    pooled = (all_bad + 2 * average) / (all_n + 2)
    difference = (n_bad + average) / (n + 1) - (all_bad - n_bad + average) / others
    return F.abs(difference), F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / others))


def _with_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add ``parent`` and ``branch``: the template of a path without and with its last segment."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    cut = F.when(F.size("segments") > settings.depth, F.concat(F.slice("segments", 1, settings.depth), F.array(F.lit(TAIL)))).otherwise(F.col("segments"))
    urls = urls.withColumn("segments", segments).withColumn("segments", cut)
    urls = urls.withColumns({"parent": F.lit(""), "branch": F.lit("")})
    for level in range(min(settings.depth, urls.agg(F.max(F.size("segments"))).first()[0] or 0)):
        urls = urls.withColumn("segment", F.get("segments", F.lit(level)))
        counts = urls.filter("segment IS NOT NULL").groupBy("host", "branch", "segment")
        counts = counts.agg(F.count("*").alias("urls"), F.count("bad").alias("n"), F.count_if("bad").alias("n_bad"))
        counts = stored(counts, "segments")
        branches = counts.groupBy("host", "branch").agg(F.sum("urls").alias("all_urls"), F.sum("n").alias("all_n"), F.sum("n_bad").alias("all_bad"))
        difference, error = _difference(*map(F.col, ("n", "n_bad", "all_n", "all_bad")), F.try_divide("all_bad", "all_n"))
        differs = F.when(F.col("n") > 0, (difference > 0) & (difference >= settings.min_z * error)).otherwise(False)
        common = (F.col("urls") >= settings.min_urls) & ((F.col("urls") >= settings.min_share * F.col("all_urls")) | differs)
        literal = stored(counts.join(branches, ["host", "branch"]).filter(common).select("host", "branch", "segment", F.col("segment").alias("literal")), "literals")
        urls = urls.join(literal, ["host", "branch", "segment"], "left")
        longer = F.concat("branch", F.lit("/"), F.coalesce("literal", F.lit(WILDCARD)))
        more = F.col("segment").isNotNull()
        urls = urls.withColumns({"parent": F.when(more, F.col("branch")).otherwise(F.col("parent")), "branch": F.when(more, longer).otherwise(F.col("branch"))})
        urls = urls.drop("segment", "literal")
    return urls.drop("segments")


def _judged_branches(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """(host, branch, purity) of every branch: similar siblings merged, and those without labelled pages judged like the nearest branch above that has some."""
    counts = urls.groupBy("host", "parent", "branch").agg(F.count("bad").alias("n"), F.count_if("bad").alias("n_bad"))
    every = stored(counts, "branches")
    n, n_bad = every.agg(F.sum("n"), F.sum("n_bad")).first()
    average = (n_bad or 0) / (n or 1)

    def purity(n: Column, n_bad: Column) -> Column:
        return (n - n_bad + settings.prior_pages * (1 - average)) / (n + settings.prior_pages)

    counts = every.filter("n > 0")
    siblings = counts.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("n_bad").alias("all_bad"))
    counts = counts.join(siblings, ["host", "parent"])
    difference, error = _difference(*map(F.col, ("n", "n_bad", "all_n", "all_bad")), average)
    similar = (F.col("all_n") > F.col("n")) & (difference < settings.min_z * error)
    counts = counts.withColumn("merged", F.when(similar, F.lit(WILDCARD)).otherwise(F.col("branch")))
    merged = counts.groupBy("host", "parent", "merged").agg(F.sum("n").alias("merged_n"), F.sum("n_bad").alias("merged_bad"))
    judged = counts.join(merged, ["host", "parent", "merged"]).select("host", "branch", purity(F.col("merged_n"), F.col("merged_bad")).alias("purity"))

    # The branches above "/a/*/b" are "/a/*", "/a" and the host as a whole.
    segments = F.split("branch", "/")
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(segments) - 1, F.lit(1))), lambda i: F.array_join(F.slice(segments, 1, i), "/"))
    upper = every.filter("n > 0").select("host", "n", "n_bad", F.explode(above).alias("upper")).groupBy("host", "upper")
    upper = upper.agg(purity(F.sum("n"), F.sum("n_bad")).alias("purity"))
    unlabelled = every.filter("n = 0").select("host", "branch", F.posexplode(above).alias("level", "upper"))
    inherited = unlabelled.join(upper, ["host", "upper"]).groupBy("host", "branch").agg(F.max_by("purity", "level").alias("purity"))
    return judged.unionByName(inherited)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, template, purity.

    ``pages`` has page_id, url and ``bad``: whether a labelled page is bad, null
    for others. The longest fitting rule decides; without one the page's
    template does. A template without labelled pages is judged like the nearest
    one above it that has some; ``purity`` is null, and the verdict ``allow``,
    where no page of a host is labelled. A null url has an empty host and path. Repeated
    rows each count; other columns are not used.
    """
    urls = _with_templates(with_host_and_path(pages.select("page_id", "url", "bad")).drop("url"), settings)
    branches = stored(_judged_branches(urls, settings), "purities")
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("purity") < settings.min_purity, BLOCK).otherwise(ALLOW)
    for r in sorted(rules, key=lambda r: len(r.site)):
        rule, verdict = F.when(r.fits(), r.site).otherwise(rule), F.when(r.fits(), r.verdict).otherwise(verdict)
    return urls.join(branches, ["host", "branch"], "left").select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), F.col("branch").alias("template"), "purity"
    )
