"""Derive a person join key from the phone number, the only person identifier that referrals and subscriptions share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import prevent_inlining
from vouchbook.functions.identifiers import extract_number, usable_phone
from vouchbook.operators.skew import find_hot_keys
from vouchbook.schema import PHONE

PERSON = "person"


def key_referrals_by_person(referrals: DataFrame) -> DataFrame:
    """Keep referrals with a usable phone number and add it as the ``person`` join key."""
    return _with_person_key(referrals, F.col(PHONE))


def key_subscriptions_by_person(subscriptions: DataFrame) -> DataFrame:
    """Keep subscriptions whose holder has a usable phone number and add it as the ``person`` join key."""
    return _with_person_key(
        subscriptions.withColumn(
            PERSON, prevent_inlining(extract_number(F.col("phone")))
        ),
        F.col(PERSON),
    )


def find_hot_person_keys(referrals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Find person keys with too many referrals and subscriptions for one task, such as a shared office number."""
    phones = referrals.select(PHONE).unionByName(
        subscriptions.select("phone"), allowMissingColumns=True
    )
    return find_hot_keys(
        phones, usable_phone(F.coalesce(PHONE, extract_number(F.col("phone"))))
    )


def _with_person_key(df: DataFrame, phone: Column) -> DataFrame:
    return df.withColumn(PERSON, usable_phone(phone)).where(F.col(PERSON).isNotNull())
