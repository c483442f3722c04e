"""Stored summary tables with full refresh, and the audit payload index.

A summary lives in a folder of versions. A refresh computes the summary,
checks its key is unique, writes a new version beside the old one and only
then publishes it by rewriting a small pointer file; readers follow the
pointer, so they always see a complete version. A summary created without
data has no pointer and cannot be read until its first refresh.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.layout import write_sorted
from ledgerline.plans.hr_reports import department_summary
from ledgerline.plans.transfers import snapshot_diff
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table, read_tables
from ledgerline.sources.versions import VersionedTable

class SummaryTable(VersionedTable):
    """A materialised query at ``path``, refreshed in full on demand."""

    def __init__(self, spark: SparkSession, path: str, query: Callable[[], DataFrame], key: str):
        super().__init__(spark, path)
        self.query, self.key = query, key

    def refresh(self) -> DataFrame:
        """Recompute, check the key, write a new version, publish it, and return
        the rows added, removed or changed since the previous version."""
        prev = self.current_version()
        name = self.write(self.query())
        fresh = self.read(name)
        dups = fresh.groupBy(self.key).count().where(F.col("count") > 1).limit(1).count()
        if dups:
            raise RuntimeError(f"{self.key} is not unique in the new version; not published")
        self.publish(name)
        before = fresh.limit(0) if prev is None else self.read(prev)
        diff = snapshot_diff(before, fresh, key=self.key, balance=fresh.columns[-1])
        diff.write.mode("overwrite").parquet(f"{self.path}/_changes/{name}")
        return self.spark.read.parquet(f"{self.path}/_changes/{name}")


def department_summary_table(spark: SparkSession, root: str, path: str) -> SummaryTable:
    """The department summary over the tables under ``root``, stored at ``path``."""
    def query() -> DataFrame:
        return department_summary(*read_tables(spark, root, "departments", "staff", "projects"))

    return SummaryTable(spark, path, query, key="dept_id")


def department_summary_refresh_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    summary = department_summary_table(spark, root, out_dir or new_run_dir(spark, "department_summary"))
    summary.refresh()
    return summary.read()


def department_summary_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The department summary, stored as a summary table and read back."""
    return department_summary_refresh_job(spark, root, out_dir)


# ---- audit payload index ------------------------------------------------------------------

def _payload_decoder():
    """Build the JSON member decoder and its partition function here, so both
    ship to Python workers by value rather than by module name."""

    class Raw(str):
        """A JSON number kept exactly as written."""

    class Obj(list):
        """A JSON object as its (key, value) pairs in document order."""

    def compact(v) -> str:
        if isinstance(v, Raw):
            return str(v)
        if isinstance(v, Obj):
            return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v) + "}"
        if isinstance(v, list):
            return "[" + ",".join(compact(x) for x in v) + "]"
        return json.dumps(v, ensure_ascii=False)

    def reject_constant(name):
        raise ValueError(f"not JSON: {name}")

    def written(v) -> str | None:
        if v is None:
            return None
        return v if isinstance(v, str) else compact(v)

    def payload(text: str):
        try:
            doc = json.loads(text, object_pairs_hook=Obj, parse_float=Raw, parse_int=Raw,
                             parse_constant=reject_constant)
            if not isinstance(doc, Obj):
                return True, None
            found: dict[str, tuple] = {}
            for k, v in doc:
                found.pop(k, None)
                found[k] = type(v).__name__, written(v)
            for k, (_, v) in found.items():
                (k + (v or "")).encode()
            return True, found
        except (ValueError, RecursionError):
            return False, None

    def members(text: str):
        parsed, found = payload(text)
        return [(k, v) for k, (_, v) in (found or {}).items()] if parsed else None

    def compare(batches):
        absent = type(None).__name__, None
        for pdf in batches:
            out = []
            for log_id, old, new in zip(pdf["log_id"], pdf["old_values"], pdf["new_values"]):
                (old_parsed, before), (new_parsed, after) = [payload(t) if isinstance(t, str) else (True, None) for t in (old, new)]
                if not (old_parsed and new_parsed):
                    out.append((log_id, None, None, None, True))
                elif before is not None and after is not None:
                    for field in before | after:
                        was, now = before.get(field, absent), after.get(field, absent)
                        if was != now:
                            out.append((log_id, field, was[1], now[1], False))
            yield pd.DataFrame(out, columns=["log_id", "field", "old_value", "new_value", "unparsed"])

    def explode(batches):
        for pdf in batches:
            ids, keys, vals, bad = [], [], [], []
            for log_id, text in zip(pdf["log_id"], pdf["new_values"]):
                found = members(text)
                rows = [(None, None, True)] if found is None else [(k, v, False) for k, v in found]
                for k, v, b in rows:
                    ids.append(int(log_id))
                    keys.append(k)
                    vals.append(v)
                    bad.append(b)
            yield pd.DataFrame({"log_id": pd.Series(ids, dtype="int64"),
                                "json_key": pd.Series(keys, dtype="object"),
                                "json_value": pd.Series(vals, dtype="object"),
                                "unparsed": pd.Series(bad, dtype="bool")})

    return members, explode, compare


_members, _explode, _compare = _payload_decoder()


def payload_members(text: str):
    """Top-level members of a JSON object as (key, value-text) pairs, the last
    of a repeated key winning; None when ``text`` is not JSON, is nested too
    deeply to read or holds half a surrogate pair, which no string column can
    store; [] when it is JSON but not an object. Numbers keep their written text, strings are
    decoded, nested objects and arrays become compact JSON."""
    return _members(text)


_INDEX_ROW = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("json_key", T.StringType()),
    T.StructField("json_value", T.StringType()),
    T.StructField("unparsed", T.BooleanType()),
])


def payload_index(audit_log: DataFrame) -> DataFrame:
    """Rows ``(log_id, json_key, json_value, unparsed)`` from each non-NULL payload.

    Decoding runs in Arrow batches per partition; JSON numbers keep their
    written text, nested objects and arrays become compact JSON, and a
    payload that does not parse yields one row flagged ``unparsed``.
    """
    return audit_log.where(F.col("new_values").isNotNull()).select("log_id", "new_values").mapInPandas(
        _explode, _INDEX_ROW)


def _parsed_rows(audit_log: DataFrame, decoded: DataFrame, out_dir: str) -> DataFrame:
    """Store ``decoded`` under ``out_dir``, copy the audit rows it flags to ``quarantine``, and return the others' rows."""
    decoded.write.mode("overwrite").partitionBy("unparsed").parquet(f"{out_dir}/_decoded")
    stored = audit_log.sparkSession.read.schema(decoded.schema).parquet(f"{out_dir}/_decoded")
    bad = stored.where("unparsed").select("log_id")
    audit_log.join(bad, "log_id", "left_semi").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return stored.where(~F.col("unparsed")).drop("unparsed")


def audit_payload_index_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "audit_payload_index")
    audit = read_table(spark, root, "audit_log")
    good = _parsed_rows(audit, payload_index(audit), out_dir)
    return write_sorted(good, f"{out_dir}/payload_index",
                        [F.col("json_key"), F.col("json_value").asc_nulls_first(), F.col("log_id")])


_CHANGE_ROW = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("unparsed", T.BooleanType()),
])


def field_changes(audit_log: DataFrame) -> DataFrame:
    """Rows ``(log_id, field, old_value, new_value, unparsed)``: the members that each logged update changed.

    Values are written as in the payload index. They are equal only if their JSON
    types are too, so ``1``, ``1.0`` and ``"1"`` all differ; a missing member equals a
    JSON null. An update with a payload that is not JSON yields one row flagged
    ``unparsed``; one without two JSON objects yields none.
    """
    return audit_log.where(F.col("action") == "UPDATE").select("log_id", "old_values", "new_values").mapInPandas(_compare, _CHANGE_ROW)


def field_changes_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The changed fields of all updates; audit rows that do not parse are kept in ``quarantine``."""
    out_dir = out_dir or new_run_dir(spark, "audit_field_changes")
    audit = read_table(spark, root, "audit_log")
    return _parsed_rows(audit, field_changes(audit), out_dir)
