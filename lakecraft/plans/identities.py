"""Customer records that belong to one person under several ids.

Two records are one person's when they agree on a contact (e-mail, phone or
address), on the first name, and on the last name but for one letter that each
side may lack.  All of this is stated as keys: a record gets one key for each
contact and spelling of its last name, and records with an equal key are linked
to one of them.  So no pairs are compared, and a frequent name or a contact
with many records makes as many rows as it has records.

A contact that customers with many different names give (a switchboard, a
fleet office) says nothing about who they are and is left out.  Names alone
never link anybody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.functions.parsing import strip_space
from lakecraft.operators.groups import linked_groups

# A contact given under more different full names than this is a shared one.
NAMES_PER_CONTACT = 20
# Digits of a phone number without its country code, and the fewest that make a number.
PHONE_DIGITS, LEAST_DIGITS = 10, 7


def _plain(text: Column) -> Column:
    """Lower case without surrounding space; NULL counts as empty."""
    return F.coalesce(F.lower(strip_space(text)), F.lit(""))


def phone_digits(phone: Column) -> Column:
    """The last ten digits of a phone number, empty when there are fewer than seven."""
    digits = F.right(F.regexp_replace(F.coalesce(phone, F.lit("")), "[^0-9]", ""), F.lit(PHONE_DIGITS))
    return F.when(F.length(digits) >= LEAST_DIGITS, digits).otherwise("")


def spellings(name: Column) -> Column:
    """``name`` and every form of it that lacks one letter."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
                          lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.array_append(shorter, name))


def contacts(records: DataFrame, record: str) -> DataFrame:
    """One row per record and contact that it gives, with its names; shared contacts are left out."""
    address = F.trim(F.regexp_replace(_plain(F.col("address")), r"[^\p{L}\p{N}]+", " "))
    given = records.select(
        F.col(record).alias("id"), _plain(F.col("first_name")).alias("first"), _plain(F.col("last_name")).alias("last"),
        F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
            ("email", _plain(F.col("email"))), ("phone", phone_digits(F.col("phone"))), ("address", address))])).alias("contact")
    ).where("contact.value <> '' AND (first <> '' OR last <> '')")
    shared = given.groupBy("contact").agg(F.count_distinct("first", "last").alias("names")).where(F.col("names") > NAMES_PER_CONTACT)
    return given.join(shared, "contact", "left_anti")


def person_ids(records: DataFrame, record: str) -> DataFrame:
    """``records`` with ``person_id``, the smallest ``record`` number among the records of one person.

    ``record`` names a column with a different whole number for each record.  It
    only labels records and never decides who is linked.  Records without a
    contact or without any name stay alone.
    """
    keys = contacts(records, record).select(
        "id", F.explode(F.transform(spellings(F.col("last")), lambda last: F.xxhash64("contact", "first", last))).alias("key"))
    # Each record is linked to the smallest one that shares a key with it.
    smallest = keys.groupBy("key").agg(F.min("id").alias("other"), F.max("id").alias("most")).where("other < most").drop("most")
    groups = linked_groups(keys.join(smallest, "key").where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    return records.join(groups.select(F.col("id").alias(record), F.col("smallest").alias("person_id")), record, "left").withColumn(
        "person_id", F.coalesce("person_id", record))
