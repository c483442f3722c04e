"""Audit payload index: decoding rules and the search law."""

import json

from ledgerline.plans import summaries
from ledgerline.plans.summaries import payload_members


def test_members_keep_written_numbers_and_compact_nesting():
    text = '{"a": 1.50, "b": {"x": 1e3, "y": [1, "two"]}, "c": null, "d": "s\\"q", "e": true, "a": 2}'
    got = dict(payload_members(text))
    assert got == {"a": "2", "b": '{"x":1e3,"y":[1,"two"]}', "c": None, "d": 's"q', "e": "true"}


def test_non_objects_and_garbage():
    assert payload_members("[1, 2]") == []
    assert payload_members('"text"') == []
    # truncated payload, made up for the test
    assert payload_members('{"status": "succ') is None
    assert payload_members('{"v": NaN}') is None


def test_unreadable_payloads_do_not_stop_the_others(spark):
    # payloads made up for the test: nested far too deeply, and half a surrogate pair
    deep, half = '{"a": ' + "[" * 200_000 + "]" * 200_000 + "}", '{"a": "\\ud800"}'
    audit = spark.createDataFrame([(1, deep), (2, half), (3, '{"a": 1}')], "log_id long, new_values string")
    rows = {tuple(r) for r in summaries.payload_index(audit).collect()}
    assert rows == {(1, None, None, True), (2, None, None, True), (3, "a", "1", False)}


def test_index_finds_exactly_the_rows_with_a_member(spark, sf001):
    idx = summaries.audit_payload_index_job(spark, sf001)
    rows = idx.collect()
    audit = spark.read.parquet(f"{sf001}/audit_log.parquet").select("log_id", "new_values").collect()
    expected = set()
    for r in audit:
        if r.new_values is None:
            continue
        try:
            doc = json.loads(r.new_values)
        except ValueError:
            continue
        if isinstance(doc, dict):
            expected.update((r.log_id, k) for k in doc)
    assert {(r.log_id, r.json_key) for r in rows} == expected
    assert len(rows) == len(expected)


def test_changed_fields_keep_types_apart(spark):
    # payloads made up for the test
    pairs = [
        ('{"a": 1, "b": {"x": [1, 2]}, "c": null, "d": "1", "e": true}', '{"e": true, "b": {"x": [1,2]}, "d": 1, "a": 1.0}'),
        ("{}", '{"a": null, "b": "null", "b": ""}'), ('{"a": 1}', "[1]"), ('{"a": 1}', None), ('{"a": 1', '{"a": 2}'), (None, "{"), ('{"k": 0}', "{}"),
    ]
    rows = [(i, "UPDATE", *p) for i, p in enumerate(pairs)] + [(50, "update", "{}", '{"a": 1}'), (51, None, "{}", '{"a": 1}')]
    audit = spark.createDataFrame(rows, "log_id long, action string, old_values string, new_values string")
    got = {tuple(r) for r in summaries.field_changes(audit).collect()}
    assert got == {
        (0, "a", "1", "1.0", False), (0, "d", "1", "1", False), (1, "b", None, "", False),
        (4, None, None, None, True), (5, None, None, None, True), (6, "k", "0", None, False)}
    swapped = audit.select("log_id", "action", audit["new_values"].alias("old_values"), audit["old_values"].alias("new_values"))
    assert {(r[0], r[1], r[3], r[2], r[4]) for r in summaries.field_changes(swapped).collect()} == got
    assert summaries.field_changes(audit.limit(0)).count() == 0


def test_unreadable_updates_are_kept_apart(spark, odd, tmp_path):
    changes = summaries.field_changes_job(spark, odd, str(tmp_path))
    audit = {r.log_id: r for r in spark.read.parquet(f"{odd}/audit_log.parquet").where("action = 'UPDATE'").collect()}
    expected, unreadable = set(), set()
    for log_id, r in audit.items():
        try:
            old, new = [None if t is None else json.loads(t, parse_int=lambda n: ("number", n), parse_float=lambda n: ("number", n)) for t in (r.old_values, r.new_values)]
        except ValueError:
            unreadable.add(log_id)
            continue
        if isinstance(old, dict) and isinstance(new, dict):
            expected.update((log_id, k) for k in old | new if repr(old.get(k)) != repr(new.get(k)))
    assert {(r.log_id, r.field) for r in changes.collect()} == expected
    assert {r.log_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == unreadable
