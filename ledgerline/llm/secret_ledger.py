"""Secret scanning over every stored version of every text, without scanning anything twice.

Texts are addressed by their SHA-256. A ledger remembers which rule, in which
version, has seen which text. A run scans only the pairs of text and rule
version that the ledger lacks, adds them, and joins all findings back to every
document that holds the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, stored, text_or_empty
from ledgerline.session import list_children, new_run_dir

_LEDGER = "blob string, rule string, version int, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the group that holds the value.

    Raise ``version`` whenever the pattern changes, so that known texts are scanned again.
    """

    name: str
    pattern: str
    value_group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # A run shorter than the least length cannot hold a longer one, so the length stands in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"[0-9a-f]{24,}+"),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in code points) of a rule's leftmost matches that do not overlap.

    The pieces between the matches and the matches themselves, in turn, make up
    the text; their lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("hit"),
        F.regexp_extract_all(text, pattern, rule.value_group).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")

    def walk(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        counts = F.coalesce(F.length(piece["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), walk, lambda s: s["spans"])
    return F.when(text.rlike(rule.pattern), walked).otherwise(none)


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts of ``docs`` that some rule has not seen, add them to the ledger, and return the ledger.

    ``ledger`` is a folder that all executors reach. Each run adds one folder to
    it; a run that stopped half-way leaves no success mark and is passed over.
    A null text is the empty text.
    """
    spark = docs.sparkSession
    text = text_or_empty(F.col("text"))
    wanted = spark.createDataFrame([(r.name, r.version) for r in rules], "rule string, version int")
    known = read_ledger(spark, ledger)
    texts = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    if known is None:
        texts = texts.withColumn("done", F.array().cast("array<string>"))
    else:
        done = known.join(F.broadcast(wanted), ["rule", "version"]).groupBy("blob").agg(F.collect_set("rule").alias("done"))
        texts = texts.join(stored(done, "secret-done"), "blob", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
        texts = texts.filter(F.size("done") < len(rules))
    unseen = texts.groupBy("blob").agg(F.any_value("text").alias("text"), F.any_value("done").alias("done"))
    scans = [
        F.when(~F.array_contains("done", rule.name), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("version"), find_spans(F.col("text"), rule).alias("spans")))
        for rule in rules
    ]
    scanned = unseen.select("blob", F.explode(F.array_compact(F.array(*scans))).alias("scan")).select("blob", "scan.*")
    scanned.write.parquet(f"{ledger}/run-{len(list_children(spark, ledger)):06d}")
    return read_ledger(spark, ledger)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """All completed scans, or None while there are none."""
    runs = [f"{ledger}/{run}" for run in list_children(spark, ledger) if "_SUCCESS" in list_children(spark, f"{ledger}/{run}")]
    return spark.read.schema(_LEDGER).parquet(*runs) if runs else None


def secrets_in(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every document: doc_id and ``found``, an array of (start, rule number, end) in text order.

    Repeated rows each get their findings; a text without secrets has an empty array.
    """
    paths = docs.select("doc_id", F.sha2(text_or_empty(F.col("text")), 256).alias("blob"))
    scans = update_ledger(docs, ledger, rules)
    current = F.coalesce(*[F.when((F.col("rule") == r.name) & (F.col("version") == r.version), F.lit(i)) for i, r in enumerate(rules)])
    # One list per text and rule: runs that overlapped may both have stored the same scan.
    found = (
        scans.filter(F.size("spans") > 0).withColumn("kind", current).filter("kind is not null")
        .select("blob", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("kind").alias("kind"), s["end"].alias("end"))).alias("spans"))
        .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_set("spans"))).alias("found"))
    )
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return paths.join(stored(found, "secret-findings"), "blob", "left").select("doc_id", F.coalesce("found", empty).alias("found"))


def secrets_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, scanning each distinct text once, with a ledger that starts empty."""
    found = secrets_in(documents(spark, sf_dir).select("doc_id", "text"), new_run_dir(spark, "secret-ledger"))
    names = F.lit([r.name for r in RULES])
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    # Counted without a lambda per rule: a second parameter would receive the element's position.
    kinds = F.col("found.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{r.name}") for i, r in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
