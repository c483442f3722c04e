"""Metadata and plain-text records derived from archived web responses.

Each response gives two WARC records that refer to it: a metadata record with the
source's status, headers and payload digest, and a conversion record with the
page's main text. Ids derive from the response's id, so a rerun gives the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.page_text import with_main_text

_END = "\r\n"


def _record(kind: str, content_type: str, block: Column) -> Column:
    """One derived record as a struct, its header in the order of the WARC 1.1 format."""
    name = F.md5(F.concat(F.lit(f"{kind} "), "record_id"))
    record_id = F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    digest = F.concat(F.lit("sha256:"), F.sha2(block, 256))
    fields = {
        "WARC-Type": F.lit(kind), "WARC-Record-ID": record_id, "WARC-Refers-To": F.col("record_id"), "WARC-Target-URI": F.col("target_uri"),
        "WARC-Date": F.col("warc_date"), "WARC-Block-Digest": digest, "Content-Type": F.lit(content_type), "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = F.concat_ws(_END, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    return F.struct(record_id.alias("record_id"), F.lit(kind).alias("warc_type"), F.col("record_id").alias("refers_to"), F.col("target_uri"),
                    lines.alias("header"), block.alias("block"), digest.alias("block_digest"))


def derived_records(responses: DataFrame) -> DataFrame:
    """Two derived records for each response.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date``, ``payload_digest``
    (as the response's own record states it) and ``http``, the whole HTTP message.
    Without a stated digest, the SHA-256 of the body stands in its place. Rows that
    repeat an id are copies and count once; a row without an id cannot be referred
    to and gives nothing. A null or bodiless message has an empty payload and text.
    Header fields whose value is null are left out. An empty table gives no records.
    """
    http = F.coalesce("http", F.lit(""))
    break_at = F.instr(http, _END * 2)
    head = F.when(break_at > 0, F.substring(http, F.lit(1), break_at - 1)).otherwise(http)
    body = F.when(break_at > 0, F.substring(http, break_at + 4, F.length(http))).otherwise("")
    pages = responses.filter("record_id is not null").select(
        "record_id", "target_uri", "warc_date", F.col("target_uri").alias("url"), head.alias("head"),
        F.coalesce("payload_digest", F.concat(F.lit("sha256:"), F.sha2(body, 256))).alias("payload"), body.alias("html"))
    # Copies go after the pages have been read, when a text is left of each of them.
    sources = with_main_text(pages).dropDuplicates(["record_id"])
    about = F.concat(F.lit("source-payload-digest: "), "payload", F.lit(_END), "head", F.lit(_END))
    records = F.array(_record("metadata", "application/warc-fields", about), _record("conversion", "text/plain; charset=utf-8", F.col("text")))
    return sources.select(F.explode(records).alias("r")).select("r.*")
