import hashlib

from ledgerline.llm.web_derivatives import derived_records

SCHEMA = "record_id string, target_uri string, warc_date string, payload_digest string, http string"
#: Made up for the test.
HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Served-By: a"
BODY = "<nav>Menu</nav><p>Grüße &amp; more</p>\r\n\r\n<p>End</p>"
ROWS = [("<urn:uuid:1>", "http://a.example/", "2025-01-01T00:00:00Z", None, f"{HEAD}\r\n\r\n{BODY}"), ("<urn:uuid:2>", None, None, "sha1:STATED", None), (None, "http://b.example/", None, None, HEAD)]


def test_each_response_gives_two_linked_records(spark):
    rows = derived_records(spark.createDataFrame([*ROWS, ROWS[0]], SCHEMA)).collect()
    found = {(r.refers_to, r.warc_type): r for r in rows}
    assert len(rows) == len(found) == 4 and len({r.record_id for r in rows}) == 4
    text, about = (found["<urn:uuid:1>", kind] for kind in ("conversion", "metadata"))
    assert text.block == "Grüße & more\n\nEnd"
    assert HEAD in about.block and hashlib.sha256(BODY.encode()).hexdigest() in about.block
    assert found["<urn:uuid:2>", "conversion"].block == ""
    assert found["<urn:uuid:2>", "metadata"].block.startswith("source-payload-digest: sha1:STATED\r\n")
    for r in rows:
        assert r.block_digest == "sha256:" + hashlib.sha256(r.block.encode()).hexdigest()
        assert f"WARC-Refers-To: {r.refers_to}\r\n" in r.header
        assert r.header.endswith(f"Content-Length: {len(r.block.encode())}")
    assert derived_records(spark.createDataFrame([], SCHEMA)).count() == 0
