"""Histories of single earlier loans, and of clients up to a given day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions import count_rows, count_true
from riskloom.operators import features

WINDOWS = {12: 365, 24: 730}  # months and days of the windows of recent history
SHORT_BY = 0.005  # an instalment is short if more than this is missing


def earlier_loan_record(previous: DataFrame, installments: DataFrame, pos_cash: DataFrame, credit_card: DataFrame) -> DataFrame:
    """Repayment record of every earlier application, joined by loan.

    Payments with the same plan version, number and due day belong to one instalment; its
    amount due is the largest they name. Monthly balances of point-of-sale loans and of
    cards count together. A loan without history has zeros, null ``worst_`` columns and is
    not completed."""
    instalment = installments.groupBy(P.PREV_ID, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT").agg(
        F.coalesce(F.max("AMT_INSTALMENT"), F.lit(0.0)).alias("due"),
        F.sum(F.coalesce("AMT_PAYMENT", F.lit(0.0))).alias("paid"),
        F.max(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("late"),
    )
    repaid = instalment.groupBy(P.PREV_ID).agg(
        count_rows().alias("instalments"),
        F.sum("due").alias("total_due"),
        F.sum("paid").alias("total_paid"),
        F.count_if(F.col("due") - F.col("paid") > SHORT_BY).alias("short_instalments"),
        F.max("late").alias("worst_days_late"),
    )
    balance = [t.select(P.PREV_ID, "MONTHS_BALANCE", "SK_DPD", "NAME_CONTRACT_STATUS") for t in (pos_cash, credit_card)]
    # Months first, loans second: both steps aggregate before they shuffle.
    month = balance[0].union(balance[1]).groupBy(P.PREV_ID, "MONTHS_BALANCE").agg(
        F.max("SK_DPD").alias("dpd"), count_true(F.col("NAME_CONTRACT_STATUS") == "Completed").alias("completed")
    )
    balances = month.groupBy(P.PREV_ID).agg(
        F.count("MONTHS_BALANCE").alias("balance_months"), F.max("dpd").alias("worst_dpd"), (F.sum("completed") > 0).alias("completed")
    )
    joined = previous.select(P.PREV_ID, P.CLIENT_ID).join(repaid, P.PREV_ID, "left").join(balances, P.PREV_ID, "left")
    zeros = {c: 0 for c in ("instalments", "total_due", "total_paid", "short_instalments", "balance_months")}
    return joined.fillna(zeros | {"completed": False}).select(
        P.PREV_ID, P.CLIENT_ID, "instalments", "total_due", "total_paid", "short_instalments",
        "worst_days_late", "balance_months", "worst_dpd", "completed",
    )


def _per_day(rows: DataFrame, day: Column, **sums: Column) -> DataFrame:
    dated = rows.withColumn("_day", day.cast("double")).where("_day is not null and not isnan(_day)")
    return dated.groupBy(P.CLIENT_ID, "_day").agg(*[total.alias(name) for name, total in sums.items()])


def history_before_decision(previous: DataFrame, bureau: DataFrame, installments: DataFrame) -> DataFrame:
    """What was known of the client before the day each earlier application was decided.

    Only rows dated strictly before that day count, so the result can train or test a
    model without leaks. History is first summed per client and day; a running sum over
    those days then serves all decisions of a client. Its length is bounded by the number
    of days, not by a busy client's rows, and no row meets another one in a join."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    closed = F.greatest(F.col("DAYS_CREDIT").cast("double"), F.col("DAYS_ENDDATE_FACT"))
    kinds = [
        _per_day(previous, F.col("DAYS_DECISION"), prev_count=count_rows(), approved_count=count_true(F.col("NAME_CONTRACT_STATUS") == P.APPROVED),
                 credit=F.sum("AMT_CREDIT"), credits=F.count("AMT_CREDIT")),
        _per_day(bureau, F.col("DAYS_CREDIT"), bureau_loans=count_rows(), amount=F.sum("AMT_CREDIT_SUM"), amounts=F.count("AMT_CREDIT_SUM")),
        # A loan counts as closed from the day after both its start and its end have passed.
        _per_day(bureau.where("DAYS_ENDDATE_FACT is not null"), closed, closed_loans=count_rows()),
        _per_day(installments, F.col("DAYS_ENTRY_PAYMENT"), payments_count=count_rows(), late_count=count_true(late > 0),
                 delay=F.sum(late), delays=F.count(late)),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kinds)
    totals = [c for c in days.columns if c not in (P.CLIENT_ID, "_day")]
    days = days.groupBy(P.CLIENT_ID, "_day").agg(*[F.sum(c).alias(c) for c in totals])
    earlier = Window.partitionBy(P.CLIENT_ID).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(P.CLIENT_ID, "_day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in totals])

    # Every decision day is a day of the client's history, so each application finds its row.
    decisions = previous.select(P.PREV_ID, P.CLIENT_ID, "DAYS_DECISION", F.col("DAYS_DECISION").cast("double").alias("_day"))
    return decisions.join(known, [P.CLIENT_ID, "_day"], "left").select(
        P.PREV_ID, P.CLIENT_ID, "DAYS_DECISION", "prev_count", "approved_count",
        F.try_divide("credit", "credits").alias("avg_prev_credit"),
        "bureau_loans", (F.col("bureau_loans") - F.col("closed_loans")).alias("open_loans"),
        F.try_divide("amount", "amounts").alias("avg_credit_amount"),
        "payments_count", F.try_divide("delay", "delays").alias("avg_days_late"), "late_count",
    )


def recent_histories(tables: dict[str, DataFrame], windows: dict[int, int] = WINDOWS) -> DataFrame:
    """All thirty-one history features over recent rows only: one row per client and window.

    ``windows`` maps each window's length in months to its length in days; monthly tables
    are cut by months, dated ones by days, and rows without a date are never recent. A
    bureau month counts by its own age, however old its loan is. Clients without anything
    recent in a window have no row; features of a table without recent rows are null.

    Every table is read once. A row is repeated for each window that holds it before the
    partial aggregation, so only client totals are shuffled, also when they are put side
    by side: they are stacked and grouped once instead of joined table by table."""

    def recent(name: str, age: str, lengths: dict[int, int]) -> DataFrame:
        held = F.array_compact(F.array(*[F.when(F.col(age) >= -length, F.lit(months)) for months, length in lengths.items()]))
        return tables[name].withColumn("months", F.explode(held))

    by_month = {months: months for months in windows}
    key = [P.CLIENT_ID, "months"]
    loan_months = features.bureau_balance_per_loan(recent(P.BUREAU_BALANCE, "MONTHS_BALANCE", by_month), [P.BUREAU_ID, "months"])
    blocks = [
        features.agg_previous(recent(P.PREVIOUS, "DAYS_DECISION", windows), key),
        features.agg_bureau(recent(P.BUREAU, "DAYS_CREDIT", windows), key),
        features.bureau_balance_from_loan_counts(tables[P.BUREAU], loan_months, by=("months",)),
        features.agg_credit_card(recent(P.CREDIT_CARD, "MONTHS_BALANCE", by_month), key),
        features.agg_installments(recent(P.INSTALLMENTS, "DAYS_INSTALMENT", windows), key),
        features.agg_pos_cash(recent(P.POS_CASH, "MONTHS_BALANCE", by_month), key),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), blocks)
    # Each feature comes from one block, so at most one of the grouped values is not null.
    return stacked.groupBy(*key).agg(*[F.max(c).alias(c) for c in stacked.columns if c not in key])


def first_arrears_curves(previous: DataFrame, pos_cash: DataFrame, credit_card: DataFrame) -> DataFrame:
    """How long loans stay clean: the Kaplan-Meier estimate per contract type.

    A loan's months on book count from its first monthly balance. It leaves the curve in the
    month of its first days past due, or, if it has none, in its last known month. One row
    per contract type and month in which loans leave: at_risk (loans that leave then or
    later), first_arrears (those past due for the first time) and clean_share (the estimated
    share never past due up to then). Loans without an application have a null type; balances
    without a month are left out; repeated rows change nothing."""
    months = [t.select(P.PREV_ID, "MONTHS_BALANCE", "SK_DPD") for t in (pos_cash, credit_card)]
    month, late = F.col("MONTHS_BALANCE"), F.col("SK_DPD") > 0
    loans = months[0].union(months[1]).where(month.isNotNull()).groupBy(P.PREV_ID).agg(
        F.min(month).alias("start"), F.max(month).alias("last"), F.min(F.when(late, month)).alias("arrears")
    )
    types = previous.groupBy(P.PREV_ID).agg(F.min("NAME_CONTRACT_TYPE").alias("contract_type"))
    leaving = loans.join(types, P.PREV_ID, "left").groupBy(
        "contract_type", (F.coalesce("arrears", "last") - F.col("start")).cast("long").alias("month_on_book")
    ).agg(count_rows().alias("leave"), F.count("arrears").alias("first_arrears"))
    # From here on there is one row per type and month.
    order = Window.partitionBy("contract_type").orderBy("month_on_book")
    at_risk = F.sum("leave").over(order.rowsBetween(0, Window.unboundedFollowing))
    stay = F.product(1 - F.col("first_arrears") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return leaving.withColumn("at_risk", at_risk).select("contract_type", "month_on_book", "at_risk", "first_arrears", stay.alias("clean_share"))
