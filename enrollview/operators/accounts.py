"""Accounts of one person: usernames connected by shared e-mail addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollview.functions.text import strip
from enrollview.operators.components import connected_components
from enrollview.session import stored


def learner_accounts(clean: DataFrame) -> DataFrame:
    """One row per username: username, person, accounts, is_active.

    Usernames with an e-mail in common (trimmed, case ignored) belong to one
    person, named by the first of them, as do those connected by a chain of such
    pairs. An e-mail needs text on both sides of its first ``@`` to connect
    anyone. A person is active if any account is.

    Everyone with an e-mail is tied to its first username only, so an address
    that very many accounts share costs one pair each.
    """
    rows = clean.filter("username IS NOT NULL").select("username", F.lower(strip("email")).alias("mail"), "is_active")
    at = F.locate("@", F.col("mail"))
    usable = (at > 1) & (at < F.length("mail"))
    users = stored(rows.groupBy("username").agg(F.bool_or("is_active").alias("is_active")), "usernames")
    mails = stored(rows.filter(usable).select("mail", "username").distinct(), "mail-users")
    first = stored(mails.groupBy("mail").agg(F.min("username").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "shared-mails")
    people = connected_components(mails.join(first, "mail").select(F.col("username").alias("a"), F.col("first").alias("b")))
    known = users.join(people, users["username"] == people["node"], "left")
    known = known.select("username", F.coalesce("root", "username").alias("person"), "is_active")
    persons = known.groupBy("person").agg(F.count("*").alias("accounts"), F.bool_or("is_active").alias("is_active"))
    return known.drop("is_active").join(persons, "person").select("username", "person", "accounts", "is_active")
