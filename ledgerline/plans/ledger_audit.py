"""Looking back over the transaction history: transfers that broke the bank's rules,
and where money from blocked customers may have gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.plans.ledger import distinct_txns
from ledgerline.session import cut_lineage
from ledgerline.sources.tables import read_tables

STRETCH = ["account_id", "stretch"]


def busy_accounts(movements: DataFrame) -> list[int]:
    """Every account with more than about a tenth of a task's share of ``movements``, and perhaps some others.

    One pass that keeps only the most frequent accounts finds them, so the list grows with the
    number of shuffle partitions (ten for each, 10,000 at most) and not with the accounts.
    """
    share = 0.1 / int(movements.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = movements.select(F.explode(F.array("from_account_id", "to_account_id")).alias("account_id")).where("account_id is not null")
    return ids.freqItems(["account_id"], max(share, 1e-4)).first()[0]


def rule_breaches(accounts: DataFrame, customers: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """Completed transfers that overdrew their sender or broke the daily limit, with the excess.

    Every completed movement counts, in order of time and id, whether it broke a rule
    or not; the stored balance is the one before the first. Salary payouts use up the
    daily limit but are held only against the balance.

    An account's movements are put in order in one task. Those of busy accounts are cut
    into hours, each of which starts from the sums of the hours before it, so they
    spread over many tasks.
    """
    transfer = F.coalesce(F.col("type") == "transfer", F.lit(False))
    salary = F.coalesce(F.col("description").startswith("Salary: "), F.lit(False))
    # Stored, so that the history is read and cleared of copies once for the three steps that need it.
    moves = stored(distinct_txns(ledger_txns.where((F.col("status") == "completed") & F.col("amount").isNotNull()).select(
        "transaction_id", "from_account_id", "to_account_id", "amount", "amount_kzt", "created_at",
        transfer.alias("is_transfer"), (transfer & ~salary).alias("is_limited"))), "completed_moves")
    busy = F.col("account_id").isin(busy_accounts(moves))
    sides = F.array(
        F.struct(F.col("from_account_id").alias("account_id"), F.lit(0).alias("side")),
        F.struct(F.col("to_account_id").alias("account_id"), F.lit(1).alias("side")))
    day = F.unix_date(F.to_date("created_at"))
    legs = moves.select("transaction_id", "amount", "amount_kzt", "created_at", "is_transfer", "is_limited", F.inline(sides)).where(
        F.col("account_id").isNotNull()).withColumn("stretch", F.when(busy, day * 24 + F.hour("created_at")).when(~busy, 0))
    sent = F.col("side") == 0
    change = F.when(sent, -F.col("amount")).otherwise(F.col("amount"))
    spent = F.when(sent, F.col("amount_kzt"))

    def before(value: Column, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    holders = accounts.select("account_id", "customer_id", "balance").join(customers.select("customer_id", "daily_limit_kzt"), "customer_id", "left")
    hours = legs.where(busy).groupBy(*STRETCH, day.alias("day")).agg(F.sum(change).alias("change"), F.sum(spent).alias("spent")).join(holders, "account_id")
    starts = hours.select(
        *STRETCH, "daily_limit_kzt",
        (F.col("balance") + before(F.col("change"), Window.partitionBy("account_id").orderBy("stretch"))).alias("start_balance"),
        before(F.col("spent"), Window.partitionBy("account_id", "day").orderBy("stretch")).alias("start_spent"),
    ).union(holders.where(~busy).select("account_id", F.lit(0), "daily_limit_kzt", "balance", F.lit(0)))
    in_order = ["created_at", "transaction_id", "side"]
    judged = legs.withColumn("day", day).join(starts, STRETCH).select(
        "transaction_id", "created_at", "side", "is_transfer",
        (F.col("amount") - F.col("start_balance") - before(change, Window.partitionBy(STRETCH).orderBy("day", *in_order))).alias("overdrawn"),
        F.when(F.col("is_limited"), F.col("amount_kzt") + F.col("start_spent") + before(spent, Window.partitionBy(*STRETCH, "day").orderBy(in_order))
               - F.col("daily_limit_kzt")).alias("over_limit"),
    ).where(sent & F.col("is_transfer") & F.col("created_at").isNotNull())
    findings = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(excess).cast("decimal(27,2)").alias("excess"))
        for rule, excess in (("insufficient_funds", "overdrawn"), ("daily_limit_exceeded", "over_limit"))])
    return judged.select("transaction_id", F.inline(findings)).where(F.col("excess") > 0)


def rule_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    return rule_breaches(*read_tables(spark, root, "bank_accounts", "bank_customers", "ledger_txns"))


def blocked_funds(accounts: DataFrame, customers: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """Accounts that money of blocked customers could have reached, with the first transfer that brought it.

    A transfer passes such money on if its sender is a blocked customer's account or
    was reached strictly earlier. Each round follows only the accounts whose first
    arrival became earlier in the round before, so there are as many rounds as the
    longest chain of first arrivals has transfers; between rounds only one row per
    reached account is kept.
    """
    blocked = customers.where(F.col("status") == "blocked").select("customer_id", F.lit(True).alias("blocked"))
    known = accounts.select("account_id", "customer_id").join(blocked, "customer_id", "left").select(
        "account_id", F.coalesce("blocked", F.lit(False)).alias("blocked"))
    transfers = distinct_txns(ledger_txns.where((F.col("status") == "completed") & (F.col("type") == "transfer") & (F.col("amount") > 0)).select(
        "transaction_id", "from_account_id", "to_account_id", "created_at"))
    senders = known.select(F.col("account_id").alias("from_account_id"), F.col("blocked").alias("from_blocked"))
    receivers = known.where(~F.col("blocked")).select(F.col("account_id").alias("to_account_id"))
    passed = cut_lineage(transfers.join(receivers, "to_account_id").join(senders, "from_account_id"))

    arrival = F.min(F.struct(F.col("created_at").alias("reached_at"), "transaction_id")).alias("first")
    never = F.lit(None).cast("timestamp_ntz").alias("known_since")
    reached = cut_lineage(passed.where("from_blocked").groupBy(F.col("to_account_id").alias("account_id")).agg(arrival).select("*", never))
    onward = passed.where(~F.col("from_blocked"))
    earlier = F.col("known_since").isNull() | (F.col("first.reached_at") < F.col("known_since"))
    while not reached.where(earlier).isEmpty():
        news = reached.where(earlier).select(F.col("account_id").alias("from_account_id"), F.col("first.reached_at").alias("since"))
        found = onward.join(news, "from_account_id").where(F.col("created_at") > F.col("since")).groupBy(
            F.col("to_account_id").alias("account_id")).agg(arrival).select("*", never)
        so_far = reached.select("account_id", "first", F.col("first.reached_at").alias("known_since"))
        reached = cut_lineage(so_far.union(found).groupBy("account_id").agg(F.min("first").alias("first"), F.max("known_since").alias("known_since")))
    return reached.select("account_id", "first.reached_at", "first.transaction_id")


def blocked_funds_job(spark: SparkSession, root: str) -> DataFrame:
    return blocked_funds(*read_tables(spark, root, "bank_accounts", "bank_customers", "ledger_txns"))
