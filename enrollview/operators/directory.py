"""Company directory: the spellings and mail domains that stand for one company.

Learners type their company in several spellings, or not at all. A mail domain
belongs to the company that most of its learners name; learners who name none
count there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollview.functions.sqltext import CLEANED_ROWS_SQL, quote, strip_sql
from enrollview.functions.rules import Domains, flag_listed_domains
from enrollview.functions.text import WHITESPACE_CLASS, strip
from enrollview.session import stored

# Values of a normalised company name that mean "no company".
BLANK_NAMES = ("", "nan", "none")


def _names_and_domains(rows: DataFrame, consumer_domains: Domains) -> DataFrame:
    """Distinct (username, name, domain) of external rows that have a name or a domain."""
    name = F.regexp_replace(F.lower(strip("company")), f"{WHITESPACE_CLASS}+", " ")
    domain = F.lower(strip(F.split_part(F.col("email"), F.lit("@"), F.lit(2))))
    found = rows.filter(~F.col("is_internal")).select("username", name.alias("name"), domain.alias("domain"))
    found = flag_listed_domains(found, "domain", consumer_domains, "consumer")
    return (
        found.select(
            "username",
            F.when(~F.col("name").isin(list(BLANK_NAMES)), F.col("name")).alias("name"),
            F.when((F.col("domain") != "") & ~F.col("consumer"), F.col("domain")).alias("domain"),
        )
        .filter("name IS NOT NULL OR domain IS NOT NULL")
        .distinct()
    )


def _domain_owners(found: DataFrame) -> DataFrame:
    """The name that more than half of a domain's naming learners wrote there: domain, owner."""
    named = found.filter("username IS NOT NULL AND name IS NOT NULL AND domain IS NOT NULL")
    written = named.groupBy("domain", "name").agg(F.count(F.lit(1)).alias("n"))
    learners = named.groupBy("domain").agg(F.count_distinct("username").alias("learners"))
    most = written.join(learners, "domain").filter(F.col("n") * 2 > F.col("learners"))
    return most.groupBy("domain").agg(F.min(F.struct(-F.col("n"), F.col("name").alias("name")))["name"].alias("owner"))


def company_directory(rows: DataFrame, consumer_domains: Domains) -> DataFrame:
    """Each company name and mail domain found, its company, and the learners of both.

    ``rows`` are cleaned rows. A domain without a majority name is a company of
    its own. Distinct learners are stored first (a job runs here) and counted
    in two steps, so that a company with most learners spreads over many tasks.
    """
    found = stored(_names_and_domains(rows, consumer_domains), "company-names")
    owners = stored(_domain_owners(found), "domain-owners")
    cells = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("alias")) for kind in ("name", "domain")])
    aliases = (
        found.select("username", F.inline(cells))
        .filter(F.col("alias").isNotNull())
        .groupBy("kind", "alias")
        .agg(F.count_distinct("username").alias("users"))
    )
    belongs = owners.select(F.lit("domain").alias("kind"), F.col("domain").alias("alias"), "owner")
    aliases = aliases.join(belongs, ["kind", "alias"], "left").withColumn("company", F.coalesce("owner", "alias"))
    unnamed = found.filter("name IS NULL").join(owners, "domain", "left")
    members = found.filter("name IS NOT NULL").select(F.col("name").alias("company"), "username").unionByName(
        unnamed.select(F.coalesce("owner", "domain").alias("company"), "username")
    )
    companies = members.groupBy("company").agg(F.count_distinct("username").alias("company_users"))
    return aliases.join(companies, "company", "left").select(
        "kind", "alias", "company", "users", F.coalesce("company_users", F.lit(0)).cast("bigint").alias("company_users")
    )


COMPANY_DIRECTORY_SQL = f"""
WITH texts AS (
  SELECT username, regexp_replace(lower({strip_sql("company")}), {quote(WHITESPACE_CLASS + "+")}, ' ', 'g') AS name,
    lower({strip_sql("split_part(email, '@', 2)")}) AS domain
  FROM ({CLEANED_ROWS_SQL}) AS c WHERE NOT is_internal),
r AS (
  SELECT username, CASE WHEN name NOT IN ('', 'nan', 'none') THEN name END AS name,
    CASE WHEN domain <> '' AND domain NOT IN (SELECT domain FROM consumer_domains) THEN domain END AS domain
  FROM texts),
named AS (SELECT * FROM r WHERE username IS NOT NULL AND name IS NOT NULL AND domain IS NOT NULL),
owners AS (
  SELECT domain, arg_min(name, (-n, name)) AS owner
  FROM (SELECT domain, name, count(DISTINCT username) AS n FROM named GROUP BY ALL) AS w
  JOIN (SELECT domain, count(DISTINCT username) AS learners FROM named GROUP BY ALL) AS l USING (domain)
  WHERE n * 2 > learners GROUP BY domain),
placed AS (SELECT r.*, coalesce(r.name, o.owner, r.domain) AS company FROM r LEFT JOIN owners o ON o.domain = r.domain),
aliases AS (
  SELECT 'name' AS kind, name AS alias, name AS company, count(DISTINCT username) AS users FROM r WHERE name IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'domain', r.domain, coalesce(o.owner, r.domain), count(DISTINCT username)
  FROM r LEFT JOIN owners o ON o.domain = r.domain WHERE r.domain IS NOT NULL GROUP BY ALL)
SELECT kind, alias, company, users,
  (SELECT count(DISTINCT username) FROM placed p WHERE p.company = aliases.company) AS company_users
FROM aliases
"""
