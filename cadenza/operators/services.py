"""Per-service views: which streaming service each subscriber and label belongs to.

A subscriber pays one service (``users.service``) and a label belongs to
one (``record_labels.service``). The known services are the distinct
non-null values of those two columns, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import money, money_sum, zero_money
from cadenza.functions.months import month_lit
from cadenza.operators.settlement import MonthArg, active_subscribers, label_royalties


def known_services(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct non-null services named by subscribers or labels."""
    return (
        users.select("service")
        .unionByName(labels.select("service"))
        .where(F.col("service").isNotNull())
        .distinct()
    )


def subscription_payments(users: DataFrame, month: MonthArg) -> DataFrame:
    """One payment per distinct active subscriber: the fee, with the service it pays.

    Columns: user_id, service, email, month, amount. A fee of 0 gives 0.00.
    """
    return active_subscribers(users).select(
        "user_id", "service", "email", month_lit(month).alias("month"), money("monthly_fee").alias("amount")
    )


def service_dues(services: DataFrame, users: DataFrame) -> DataFrame:
    """Active fees per service, shown for every service in ``services`` (0.00 when none).

    Columns: service, owed.
    """
    owed = (
        active_subscribers(users)
        .where(F.col("service").isNotNull())
        .groupBy("service")
        .agg(money_sum("monthly_fee").alias("owed"))
    )
    return services.select("service").join(owed, "service", "left").select(
        "service", F.coalesce("owed", zero_money()).alias("owed")
    )


def credit_service_balances(services: DataFrame, users: DataFrame) -> DataFrame:
    """Add each service's dues from active subscribers to its stored balance.

    ``services`` carries ``service, balance``; a service without subscribers
    keeps its balance. Columns: service, balance, owed, new_balance.
    """
    dues = service_dues(services.select("service").distinct(), users)
    return services.select("service", "balance").join(dues, "service", "left").select(
        "service",
        money("balance").alias("balance"),
        F.coalesce("owed", zero_money()).alias("owed"),
        money(F.col("balance") + F.coalesce("owed", zero_money())).alias("new_balance"),
    )


def label_royalties_by_service(
    labels: DataFrame, artists: DataFrame, sings: DataFrame, songs: DataFrame, month: MonthArg
) -> DataFrame:
    """Label royalties keyed also by the label's service (null when it has none).

    Columns: service, earner_id, month, amount.
    """
    royalties = label_royalties(labels, artists, sings, songs, month)
    return royalties.join(labels.select("earner_id", "service"), "earner_id").select(
        "service", "earner_id", "month", "amount"
    )


def service_statement(services: DataFrame, users: DataFrame, month: MonthArg) -> DataFrame:
    """Each service with its subscribers' payments, keeping services that have none.

    Payments with a null or unknown service do not appear. Columns:
    service, user_id, email, month, amount.
    """
    payments = subscription_payments(users, month).where(F.col("service").isNotNull())
    known = services.select("service").distinct()
    # Payments stream against the small service list (a service with a very
    # large share of subscribers never lands in one task); services without
    # payments are added from an anti join against their distinct names.
    paid = payments.join(known, "service").select("service", "user_id", "email", "month", "amount")
    unpaid = known.join(payments.select("service").distinct(), "service", "left_anti").select(
        "service",
        F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("decimal(18,2)").alias("amount"),
    )
    return paid.unionByName(unpaid)
