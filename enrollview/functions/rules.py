"""Ordered keyword rules compiled into native ``CASE WHEN`` expressions.

A rule table has one row per (rule_order, label, keyword). The first rule, by
``rule_order`` and then label, with a keyword that occurs in the text as a
literal substring assigns its label. Rule tables are configuration: they have a few dozen rows
and do not grow with the data, so they are read once on the Spark driver and
turned into an expression that runs inside whole-stage code generation. Lists
of mail domains may grow, so they are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Mail domains as a table with a column ``domain``, or a few given as texts.
Domains = DataFrame | Sequence[str]


@dataclass(frozen=True)
class Rule:
    order: int
    label: str
    keywords: tuple[str, ...]


def rules_from_rows(rows: Iterable[tuple[int, str, str]]) -> tuple[Rule, ...]:
    """Group (rule_order, label, keyword) rows into ordered rules.

    One rule per (rule_order, label); two labels sharing an order are tried
    in label order, so the result never depends on row order.
    """
    by_key: dict[tuple[int, str], list[str]] = {}
    for order, label, keyword in rows:
        keywords = by_key.setdefault((int(order), label), [])
        if keyword not in keywords:
            keywords.append(keyword)
    return tuple(Rule(o, label, tuple(by_key[(o, label)])) for o, label in sorted(by_key))


def load_rules(rule_table: DataFrame) -> tuple[Rule, ...]:
    """Read a rule table (rule_order, label, keyword) into ordered rules."""
    rows = rule_table.select("rule_order", "label", "keyword").dropDuplicates().orderBy("rule_order", "label", "keyword").collect()
    return rules_from_rows((r["rule_order"], r["label"], r["keyword"]) for r in rows)


def flag_listed_domains(df: DataFrame, column: str, domains: Domains, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether text ``column`` is one of ``domains``.

    A table of domains is joined, so it may have any size; Spark broadcasts a small one.
    """
    if not isinstance(domains, DataFrame):
        if not domains:
            return df.withColumn(flag, F.lit(False))
        domains = df.sparkSession.createDataFrame([(d,) for d in domains], "domain string")
    listed = domains.select(F.col("domain").alias("_listed")).filter("_listed IS NOT NULL").distinct()
    return df.join(listed, F.col(column) == F.col("_listed"), "left").withColumn(flag, F.col("_listed").isNotNull()).drop("_listed")


def domains_fingerprint(domains: Domains) -> str:
    """A short text that changes with the set of domains."""
    if not isinstance(domains, DataFrame):
        return repr(sorted(set(domains)))
    return repr(tuple(domains.select("domain").distinct().agg(F.count("domain"), F.sum(F.xxhash64("domain").cast("decimal(38,0)"))).first()))


def first_matching_label(text: Column, rules: Sequence[Rule], default: str) -> Column:
    """Label of the first rule with a keyword contained in ``text``."""
    expr = None
    for rule in rules:
        hit = None
        for kw in rule.keywords:
            cond = text.contains(F.lit(kw))
            hit = cond if hit is None else (hit | cond)
        if hit is None:
            continue
        expr = F.when(hit, F.lit(rule.label)) if expr is None else expr.when(hit, F.lit(rule.label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
