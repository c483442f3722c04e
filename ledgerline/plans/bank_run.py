"""The bank's whole run: accounts for payees, then salaries, then transfers, with one commit for all results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.ordering import sequence_numbers
from ledgerline.plans.ledger import post_movements
from ledgerline.plans.payroll import distinct_batches, items, post_salaries, run_payroll
from ledgerline.plans.transfers import post_transfers
from ledgerline.session import cut_lineage, new_run_dir, path_exists, write_marker
from ledgerline.sources.tables import SCHEMAS, read_tables
from ledgerline.sources.versions import VersionedTable

#: The tables that a run publishes, and the parts that make them up.
RESULTS = {
    "bank_accounts": ("transfers/bank_accounts",),
    "transactions": ("salaries/transactions", "transfers/transactions"),
    "audit_log": ("transfers/audit_log",),
    "salary_items": ("salaries/outcomes",),
    "transfer_requests": ("transfers/outcomes",),
}

#: Account numbers that this library gives out: this letter and 18 digits.
OWN_NUMBER = "^P[0-9]{18}$"


def run_bank(spark: SparkSession, root: str, out_dir: str, actor: str | None = None) -> str:
    """Pay all salary batches of ``root``, then decide all transfer requests on the balances they leave.

    Salaries count towards the daily limit of the company's account on the day
    their batch was submitted. Both steps read ``root`` and write under ``out_dir``;
    one marker at the end publishes all their tables together. A rerun after a stop
    takes up a step that was complete as it is, and redoes one that was not whole.
    """
    if path_exists(spark, f"{out_dir}/_COMMITTED"):
        return out_dir
    batches, requests, accounts, customers, fx_rates, history = read_tables(
        spark, root, "payroll_batches", "transfer_requests", "bank_accounts", "bank_customers", "fx_rates", "ledger_txns")
    salaries, transfers = f"{out_dir}/salaries", f"{out_dir}/transfers"
    if not path_exists(spark, f"{salaries}/_COMMITTED"):
        post_salaries(batches, accounts, customers, history, salaries)
    if not path_exists(spark, f"{transfers}/_COMMITTED"):
        paid_accounts = spark.read.schema(SCHEMAS["bank_accounts"]).parquet(f"{salaries}/bank_accounts")
        longer_history = history.unionByName(spark.read.schema(SCHEMAS["ledger_txns"]).parquet(f"{salaries}/transactions"))
        post_transfers(requests, paid_accounts, customers, fx_rates, longer_history, transfers, actor)
    write_marker(spark, f"{out_dir}/_COMMITTED", "ok")
    return out_dir


def result(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of :data:`RESULTS`; raises while the run has not been published."""
    if not path_exists(spark, f"{out_dir}/_COMMITTED"):
        raise RuntimeError(f"the run at {out_dir} is not complete")
    first, *others = (spark.read.parquet(f"{out_dir}/{part}") for part in RESULTS[name])
    for part in others:
        first = first.unionByName(part, allowMissingColumns=True)
    return first


def closing_balances_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """What the whole run takes from and gives to every account, and the balance it leaves."""
    out = run_bank(spark, root, out_dir or new_run_dir(spark, "bank_full_run"))
    moved = result(spark, out, "transactions").select("from_account_id", "to_account_id", "amount")
    return post_movements(*read_tables(spark, root, "bank_accounts"), moved).select(
        "account_id", F.col("balance").alias("opening_balance"), "debits", "credits", F.col("new_balance").alias("closing_balance"))


# ---- accounts for payees --------------------------------------------------------------------

def judge_payees(batches: DataFrame, customers: DataFrame, accounts: DataFrame, opened: DataFrame) -> DataFrame:
    """``iin``, ``customer_id``, ``outcome`` and ``account_id`` of every payee of a salary batch.

    ``opened`` are accounts that earlier runs opened and that need not be in
    ``accounts`` yet. Ids of new accounts follow the greatest of both, in the order
    of their customers.
    """
    payees = items(distinct_batches(batches)).select("iin").where("iin is not null").distinct()
    known = customers.groupBy("iin").agg(F.min("customer_id").alias("customer_id"))
    held = accounts.where("currency = 'KZT'").join(opened.select("account_id"), "account_id", "left_anti").groupBy("customer_id").agg(
        F.count("*").alias("_held"), F.min("account_id").alias("_own"))
    earlier = opened.select("customer_id", F.col("account_id").alias("_opened"))
    judged = payees.join(known, "iin", "left").join(held, "customer_id", "left").join(earlier, "customer_id", "left")
    outcome = (
        F.when(F.col("customer_id").isNull(), "unknown_customer")
        .when((F.col("_held") > 1) | (F.col("_held").isNotNull() & F.col("_opened").isNotNull()), "ambiguous")
        .when(F.col("_held") == 1, "existing")
        .otherwise("opened"))
    judged = judged.withColumn("outcome", outcome)
    top = accounts.select("account_id").unionByName(opened.select("account_id")).agg(F.coalesce(F.max("account_id"), F.lit(0))).first()[0]
    new = judged.where("outcome = 'opened' and _opened is null").select("customer_id")
    numbered = sequence_numbers(new, "customer_id", "_new", start=top + 1)
    account = F.when(F.col("outcome") == "existing", F.col("_own")).when(F.col("outcome") == "opened", F.coalesce("_opened", "_new"))
    return judged.join(numbered, "customer_id", "left").select("iin", "customer_id", "outcome", account.alias("account_id"))


def new_accounts(judged: DataFrame, accounts: DataFrame, opened: DataFrame) -> DataFrame:
    """Rows of the accounts table for the payees whose account is not in ``opened`` yet: empty, active and opened now."""
    numbers = accounts.select("account_number").unionByName(opened.select("account_number")).where(F.col("account_number").rlike(OWN_NUMBER))
    last = numbers.agg(F.coalesce(F.max(F.substring("account_number", 2, 18).cast("long")), F.lit(0))).first()[0]
    missing = judged.where("outcome = 'opened'").join(opened.select("account_id"), "account_id", "left_anti")
    numbered = sequence_numbers(missing, "account_id", "_number", start=last + 1)
    values = {
        "account_number": F.concat(F.lit("P"), F.lpad(F.col("_number").cast("string"), 18, "0")), "currency": F.lit("KZT"), "balance": F.lit(0),
        "is_active": F.lit(True), "opened_at": F.localtimestamp(), "closed_at": F.lit(None)}
    return numbered.select(*[values.get(f.name, F.col(f.name) if f.name in numbered.columns else None).cast(f.dataType).alias(f.name)
                             for f in SCHEMAS["bank_accounts"]])


def payee_accounts_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Open a KZT account for every salary payee who is a customer without one.

    The accounts opened so far are a table of their own under ``state_dir``, in the
    form of the accounts table. A rerun reads it first, so nobody gets a second
    account or another id.
    """
    batches, customers, accounts = read_tables(spark, root, "payroll_batches", "bank_customers", "bank_accounts")
    table = VersionedTable(spark, f"{state_dir or new_run_dir(spark, 'payee_accounts')}/opened_accounts")
    opened = table.read() if table.current_version() else spark.createDataFrame([], SCHEMAS["bank_accounts"])
    judged = cut_lineage(judge_payees(batches, customers, accounts, opened))
    table.replace(opened.unionByName(new_accounts(judged, accounts, opened)))
    return judged


# ---- failed salary items, to be submitted again ---------------------------------------------

def retry_batches(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """One new batch per company with its items that failed for want of an account or of funds.

    ``batch_id`` follows the greatest one, in the order of the oldest item that each
    company tries again; ``items`` keeps the order of the batches and their items.
    """
    failed = outcomes.where(F.col("reason").isin("account_not_found", "insufficient_company_funds"))
    company = distinct_batches(batches).select("batch_id", "company_account")
    listed = failed.join(company, "batch_id").groupBy("company_account").agg(
        F.min("batch_id").alias("_oldest"), F.count("*").alias("item_count"), F.sum("amount").cast("decimal(25,2)").alias("total"),
        F.array_sort(F.collect_list(F.struct("batch_id", "item_no", "iin", "amount", "description"))).alias("_items"))
    top = batches.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    plain = F.transform("_items", lambda i: F.struct(i["iin"].alias("iin"), i["amount"].alias("amount"), i["description"].alias("description")))
    return sequence_numbers(listed, "_oldest", "batch_id", start=top + 1).select("batch_id", "company_account", "item_count", "total", plain.alias("items"))


def retry_batches_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the batches to submit again in the form of ``payroll_batches``; a rerun finds those of the run and adds none."""
    out_dir = out_dir or new_run_dir(spark, "payroll_retry")
    table = VersionedTable(spark, f"{out_dir}/retry_batches")
    if table.current_version() is None:
        run_payroll(spark, root, f"{out_dir}/salaries")
        again = retry_batches(spark.read.parquet(f"{out_dir}/salaries/outcomes"), *read_tables(spark, root, "payroll_batches"))
        table.replace(again.withColumn("submitted_at", F.localtimestamp()))
    stored = table.read()
    as_batches = stored.select("batch_id", "company_account", F.to_json("items", {"ignoreNullFields": "false"}).alias("items"), "submitted_at")
    as_batches.write.mode("overwrite").parquet(f"{out_dir}/payroll_batches")
    return stored.drop("submitted_at")
