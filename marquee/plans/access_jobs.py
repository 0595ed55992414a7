"""Reader-facing extracts and audits over the rental and staff tables: one renter's own
rows, principal names, a column-restricted staff view, shared or bare password hashes,
renter identity groups, film search terms and every role's table privileges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.expressions import normalised, search_terms
from marquee.operators.access import (columns_for, credential_audit, effective_privileges, principal_name,
                                      principal_subject, resolve_principals, rows_for)
from marquee.operators.components import connected_components
from marquee.operators.relational import latest_per_key
from marquee.sources.tables import Tables

STAFF_READER_COLUMNS = ["staff_id", "first_name", "last_name", "store_id", "station_id", "role_name"]


# ---------------------------------------------------------------- renter_extract
def renter_extract(renters: DataFrame, rentals: DataFrame, payments: DataFrame,
                   principal: str | Column | None = None, default_customer: int = 2) -> DataFrame:
    """Stored rentals and payments of the one renter a ``client_<first>_<last>`` principal
    resolves to; none when no renter or several match. The default principal is built from
    renter ``default_customer`` inside the plan."""
    if principal is None:
        principal = (renters.where(F.col("customer_id") == default_customer)
                     .select(principal_name("first_name", "last_name")).scalar())
    elif isinstance(principal, str):
        principal = F.lit(principal)
    subject = principal_subject(renters, principal)
    r = rows_for(rentals, subject, "customer_id").select(
        F.lit("rental").alias("source"), F.col("rental_id").alias("row_id"), "customer_id",
        F.col("rental_date").alias("event_time"), F.lit(None).cast("decimal(5,2)").alias("amount"))
    p = rows_for(payments, subject, "customer_id").select(
        F.lit("payment").alias("source"), F.col("payment_id").alias("row_id"), "customer_id",
        F.col("payment_date").alias("event_time"), "amount")
    return r.unionByName(p)


def renter_extract_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return renter_extract(t.renters, t.rentals, t.payments)


RENTER_EXTRACT_SQL = """
WITH pr AS (SELECT 'client_' || lower(trim(first_name)) || '_' || lower(trim(last_name)) AS p FROM renters WHERE customer_id = 2),
hit AS (SELECT r.customer_id FROM renters r, pr
        WHERE lower(trim(r.first_name)) = lower(split_part(pr.p, '_', 2))
          AND lower(trim(r.last_name)) = lower(split_part(pr.p, '_', 3))),
subj AS (SELECT min(customer_id) AS customer_id FROM hit HAVING COUNT(*) = 1)
SELECT 'rental' AS source, rental_id AS row_id, customer_id, rental_date AS event_time, NULL::DECIMAL(5,2) AS amount
FROM rentals WHERE customer_id IN (SELECT customer_id FROM subj)
UNION ALL
SELECT 'payment', payment_id, customer_id, payment_date, amount FROM payments WHERE customer_id IN (SELECT customer_id FROM subj)
"""


# ---------------------------------------------------------------- resolve_principals
def resolve_principals_job(spark: SparkSession, root: str) -> DataFrame:
    return resolve_principals(Tables(spark, root).renters)


RESOLVE_PRINCIPALS_SQL = """
WITH n AS (SELECT customer_id, 'client_' || lower(trim(first_name)) || '_' || lower(trim(last_name)) AS principal FROM renters),
c AS (SELECT principal, COUNT(*) AS matches FROM n WHERE principal IS NOT NULL GROUP BY 1)
SELECT n.customer_id, n.principal, COALESCE(c.matches, 0)::BIGINT AS matches,
       CASE WHEN n.principal IS NULL THEN 'missing' WHEN c.matches = 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM n LEFT JOIN c ON c.principal = n.principal
"""


# ---------------------------------------------------------------- staff_columns_extract
def staff_columns_extract(staff: DataFrame, requested: Sequence[str] | None = None,
                          allowed: Sequence[str] = tuple(STAFF_READER_COLUMNS)) -> DataFrame:
    """The staff table restricted to the reader's permitted columns."""
    return columns_for(staff, list(allowed), requested)


def staff_columns_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_columns_extract(Tables(spark, root).staff)


STAFF_COLUMNS_EXTRACT_SQL = "SELECT staff_id, first_name, last_name, store_id, station_id, role_name FROM staff"


# ---------------------------------------------------------------- credential_audit
def credential_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return credential_audit(Tables(spark, root).staff, "staff_id", "username", "password_hash")


CREDENTIAL_AUDIT_SQL = """
WITH c AS (SELECT password_hash, COUNT(*) - 1 AS shared_with FROM staff WHERE password_hash IS NOT NULL GROUP BY 1)
SELECT s.staff_id, s.username, c.shared_with::BIGINT AS shared_with,
       regexp_full_match(s.password_hash, '[0-9a-fA-F]{40}') AS weak
FROM staff s JOIN c ON c.password_hash = s.password_hash
WHERE c.shared_with > 0 OR regexp_full_match(s.password_hash, '[0-9a-fA-F]{40}')
"""


# ---------------------------------------------------------------- renter_identity_groups
def renter_identity_groups(renters: DataFrame) -> DataFrame:
    """Renter records of one person: connected through equal normalised e-mails or equal
    normalised first and last names, taken transitively."""
    email = F.concat(F.lit("e:"), normalised("email"))
    name = F.concat(F.lit("n:"), normalised("first_name"), F.lit("\u0000"), normalised("last_name"))
    links = (renters.select("customer_id", email.alias("link"))
             .unionByName(renters.select("customer_id", name.alias("link"))))
    return connected_components(links, "customer_id", "link", renters)


def renter_identity_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return renter_identity_groups(Tables(spark, root).renters)


# ---------------------------------------------------------------- film_search_terms
def film_search_terms(films: DataFrame) -> DataFrame:
    """Sorted distinct search words of each film's title and whole description."""
    return films.select("film_id", search_terms("title", "description").alias("terms"))


def film_search_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return film_search_terms(Tables(spark, root).films)


FILM_SEARCH_TERMS_SQL = r"""
SELECT film_id,
       list_sort(list_distinct(list_filter(
         regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '[\p{L}\p{Nd}]+'),
         lambda w: w NOT IN ('a', 'an', 'and', 'the', 'of', 'in', 'on', 'to', 'is', 'for', 'with')))) AS terms
FROM films
"""


# ---------------------------------------------------------------- effective_privileges
def effective_privileges_job(spark: SparkSession, root: str) -> DataFrame:
    """Review of who may do what, from the log of grants, revokes and memberships. The last statement about a role's
    privilege on a table decides, so what was granted again after a revoke is held."""
    log = Tables(spark, root).ddl_log
    keys = ["role_name", "table_name", "privilege"]
    last = (latest_per_key(log.where(F.col("action").isin("GRANT", "REVOKE")).select(*keys, "entry_id", "action"),
                           keys, ["entry_id"]).withColumnRenamed("role_name", "role"))
    members = log.where(F.col("action") == "MEMBER").select(F.col("role_name").alias("member"), "group_role")
    return effective_privileges(last.where(F.col("action") == "GRANT"), last.where(F.col("action") == "REVOKE"), members)
