"""Clean customer files carried on to one row per person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.groups import linked_groups
from feedwarden.plans.records import current_values, validation
from feedwarden.session import stage

CUSTOMERS = "customers"


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person, merged from the records of all current deliveries.

    Records are one person's when they share a customer id or an email, or are linked by a
    chain of such records. Emails are compared without outer spaces and the case of A-Z;
    blank ones link nothing. ``person_id`` is the person's smallest customer id. Name, email,
    country and credit limit are those of the record that landed last.
    """
    latest = ["full_name", "email", "country", "credit_limit"]
    records = stage(current_values(validation(spark, folder), CUSTOMERS, ["customer_id", *latest, "signup_at"]),
                    "customer-records")
    plain = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    links = records.select(F.col("customer_id").alias("member"), F.when(plain != "", plain).alias("tie"))
    people = linked_groups(links).select(F.col("member").alias("customer_id"), F.col("first_member").alias("person_id"))

    # A customer id and an email each belong to one person, so both are counted apart from the records.
    ids = people.groupBy("person_id").agg(F.count("*").alias("customer_ids"))
    emails = (links.where("tie is not null").groupBy("tie").agg(F.min("member").alias("customer_id"))
              .join(people, "customer_id").groupBy("person_id").agg(F.count("*").alias("emails")))
    merged = records.join(people, "customer_id").groupBy("person_id").agg(
        F.count("*").alias("records"), F.min("signup_at").alias("first_signup_at"),
        F.max_by(F.struct(*latest), F.struct("landed_at", "upload_id", "line_no")).alias("last"))
    return merged.join(ids, "person_id").join(emails, "person_id", "left").select(
        "person_id", "records", "customer_ids", F.coalesce("emails", F.lit(0)).cast("bigint").alias("emails"),
        *(f"last.{c}" for c in latest), "first_signup_at")
