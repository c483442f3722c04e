"""Brute-force, one-request-at-a-time versions of the transfer and payroll
rules, written straight from their definitions, to test the Spark jobs."""

from __future__ import annotations

import decimal
import json

import duckdb

D = decimal.Decimal
CTX = decimal.Context(prec=80)


def load(root: str, name: str):
    return duckdb.sql(f"SELECT * FROM read_parquet('{root}/{name}.parquet')").fetchall(), \
        [d[0] for d in duckdb.sql(f"DESCRIBE SELECT * FROM read_parquet('{root}/{name}.parquet')").fetchall()]


def rows(root: str, name: str) -> list[dict]:
    data, cols = load(root, name)
    return [dict(zip(cols, r)) for r in data]


def latest_rates(root: str) -> dict:
    best = {}
    for r in rows(root, "fx_rates"):
        k = (r["from_currency"], r["to_currency"])
        key = (r["valid_from"], r["rate_id"])
        if k not in best or key > best[k][0]:
            best[k] = (key, r["rate"])
    return {k: v[1] for k, v in best.items()}


def distinct_by(items: list[dict], key: str) -> list[dict]:
    seen = {}
    for r in items:
        seen.setdefault(r[key], r)
    return list(seen.values())


def process(root: str, balance: dict | None = None, salaries: list[tuple] = (), moves: list | None = None) -> dict[int, tuple]:
    """request_seq -> (status, reason, amount_kzt rounded) by the serial rules.

    ``balance`` and ``salaries`` (account, day, amount) are what a payroll run before
    leaves; accepted transfers are added to ``moves`` as (sender, receiver, amount).
    """
    accounts = rows(root, "bank_accounts")
    customers = {c["customer_id"]: c for c in rows(root, "bank_customers")}
    rates = latest_rates(root)
    by_number: dict[str, dict] = {}
    for a in sorted(accounts, key=lambda a: a["account_id"]):
        by_number.setdefault(a["account_number"], a)
    active_sender, active_recv = {}, {}
    for a in sorted(accounts, key=lambda a: a["account_id"]):
        if a["is_active"] is True:
            active_recv.setdefault(a["account_number"], a)
            if a["customer_id"] in customers:
                active_sender.setdefault(a["account_number"], a)
    balance = balance or {a["account_id"]: a["balance"] for a in accounts}
    spent: dict[tuple, D] = {}
    for t in distinct_by(rows(root, "ledger_txns"), "transaction_id"):
        if t["status"] == "completed" and t["amount_kzt"] is not None and t["from_account_id"] is not None:
            k = (t["from_account_id"], t["created_at"].date())
            spent[k] = CTX.add(spent.get(k, D(0)), t["amount_kzt"])
    for account, day, amount in salaries:
        spent[account, day] = CTX.add(spent.get((account, day), D(0)), amount)
    out = {}
    for r in sorted(distinct_by(rows(root, "transfer_requests"), "request_seq"), key=lambda r: r["request_seq"]):
        s = active_sender.get(r["from_account"])
        v = active_recv.get(r["to_account"])
        rate = D(1) if r["currency"] == "KZT" else rates.get((r["currency"], "KZT"))
        kzt = None if rate is None or r["amount"] is None else CTX.multiply(r["amount"], rate)
        rounded = None if kzt is None else kzt.quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)
        reason = None
        if s is None:
            reason = "sender_not_found"
        elif v is None:
            reason = "receiver_not_found"
        elif customers[s["customer_id"]]["status"] not in (None, "active"):
            reason = "customer_not_active"
        elif r["amount"] is None or r["amount"] <= 0:
            reason = "invalid_amount"
        elif rate is None:
            reason = "no_rate"
        else:
            k = (s["account_id"], r["requested_at"].date())
            lim = customers[s["customer_id"]]["daily_limit_kzt"]
            if lim is not None and CTX.add(spent.get(k, D(0)), kzt) > lim:
                reason = "daily_limit_exceeded"
            elif balance[s["account_id"]] is not None and balance[s["account_id"]] < r["amount"]:
                reason = "insufficient_funds"
            else:
                spent[k] = CTX.add(spent.get(k, D(0)), kzt)
                if moves is not None:
                    moves.append((s["account_id"], v["account_id"], r["amount"]))
                if balance[s["account_id"]] is not None:
                    balance[s["account_id"]] -= r["amount"]
                if balance[v["account_id"]] is not None:
                    balance[v["account_id"]] += r["amount"]
        out[r["request_seq"]] = ("completed" if reason is None else "failed", reason, rounded)
    return out


def funds_guard(root: str) -> dict[int, tuple]:
    """request_seq -> (balance_before, funded) for the funds rule alone."""
    accounts = rows(root, "bank_accounts")
    by_number: dict[str, dict] = {}
    for a in sorted(accounts, key=lambda a: a["account_id"]):
        by_number.setdefault(a["account_number"], a)
    balance = {a["account_id"]: a["balance"] for a in accounts}
    out = {}
    for r in sorted(distinct_by(rows(root, "transfer_requests"), "request_seq"), key=lambda r: r["request_seq"]):
        s, v = by_number.get(r["from_account"]), by_number.get(r["to_account"])
        if s is None or v is None or r["amount"] is None or r["amount"] <= 0:
            continue
        b = balance[s["account_id"]]
        ok = b is None or b >= r["amount"]
        out[r["request_seq"]] = (b, ok)
        if ok:
            if balance[s["account_id"]] is not None:
                balance[s["account_id"]] -= r["amount"]
            if balance[v["account_id"]] is not None:
                balance[v["account_id"]] += r["amount"]
    return out


def payroll(root: str) -> dict[tuple, tuple]:
    """(batch_id, item_no) -> (iin, amount, status, reason, payee) by the serial rules."""
    accounts = rows(root, "bank_accounts")
    customers = rows(root, "bank_customers")
    by_number: dict[str, dict] = {}
    for a in sorted(accounts, key=lambda a: a["account_id"]):
        by_number.setdefault(a["account_number"], a)
    cust_by_iin: dict[str, list] = {}
    for c in customers:
        cust_by_iin.setdefault(c["iin"], []).append(c["customer_id"])
    kzt_account: dict[int, int] = {}
    for a in sorted(accounts, key=lambda a: a["account_id"]):
        if a["currency"] == "KZT" and a["customer_id"] is not None:
            kzt_account.setdefault(a["customer_id"], a["account_id"])
    balance = {a["account_id"]: a["balance"] for a in accounts}
    out = {}
    for b in sorted(distinct_by(rows(root, "payroll_batches"), "batch_id"), key=lambda b: b["batch_id"]):
        items = json.loads(b["items"], parse_float=D, parse_int=D)
        company = by_number.get(b["company_account"])
        parsed, bad = [], False
        for it in items:
            amt = it.get("amount")
            if isinstance(amt, str):
                try:
                    if amt != amt.strip() or not amt:
                        raise decimal.InvalidOperation
                    amt = D(amt)
                    if not amt.is_finite():
                        raise decimal.InvalidOperation
                except decimal.InvalidOperation:
                    bad = True
                    amt = None
            elif isinstance(amt, bool) or (amt is not None and not isinstance(amt, D)):
                bad = True
                amt = None
            parsed.append((it.get("iin"), amt))
        if company is None or bad:
            why = "unknown_company" if company is None else "bad_amount"
            for i, (iin, amt) in enumerate(parsed):
                out[(b["batch_id"], i)] = (iin, amt, "failed", why, None)
            continue
        total = sum((a for _, a in parsed if a is not None and a > 0), D(0))
        cbal = balance[company["account_id"]]
        if cbal is not None and cbal < total:
            for i, (iin, amt) in enumerate(parsed):
                why = "invalid_amount" if amt is None or amt <= 0 else "insufficient_company_funds"
                out[(b["batch_id"], i)] = (iin, amt, "failed", why, None)
            continue
        for i, (iin, amt) in enumerate(parsed):
            if amt is None or amt <= 0:
                out[(b["batch_id"], i)] = (iin, amt, "failed", "invalid_amount", None)
                continue
            payee = None
            for cid in cust_by_iin.get(iin, []):
                acc = kzt_account.get(cid)
                if acc is not None and (payee is None or acc < payee):
                    payee = acc
            if payee is None:
                out[(b["batch_id"], i)] = (iin, amt, "failed", "account_not_found", None)
                continue
            if balance[company["account_id"]] is not None:
                balance[company["account_id"]] -= amt
            if balance[payee] is not None:
                balance[payee] += amt
            out[(b["batch_id"], i)] = (iin, amt, "paid", None, payee)
    return out


def full_run(root: str) -> dict[int, tuple]:
    """account_id -> (opening, debits, credits, closing) after all salaries and then all transfers."""
    accounts = sorted(rows(root, "bank_accounts"), key=lambda a: a["account_id"])
    batches = {b["batch_id"]: b for b in rows(root, "payroll_batches")}
    company = {}
    for a in accounts:
        company.setdefault(a["account_number"], a["account_id"])
    balance, salaries, moves = {a["account_id"]: a["balance"] for a in accounts}, [], []
    for (batch, _), (_, amount, status, _, payee) in payroll(root).items():
        if status == "paid":
            payer = company[batches[batch]["company_account"]]
            salaries.append((payer, batches[batch]["submitted_at"].date(), amount))
            moves.append((payer, payee, amount))
            for account, change in ((payer, -amount), (payee, amount)):
                if balance[account] is not None:
                    balance[account] += change
    process(root, balance, salaries, moves)
    out = {}
    for a in accounts:
        debits = sum((m[2] for m in moves if m[0] == a["account_id"]), D(0))
        credits = sum((m[2] for m in moves if m[1] == a["account_id"]), D(0))
        out[a["account_id"]] = (a["balance"], debits, credits, None if a["balance"] is None else a["balance"] - debits + credits)
    return out


def daily_limit(root: str) -> dict[int, tuple]:
    """request_seq -> (sender_account_id, spent_before, within_limit) for the limit rule alone."""
    accounts = rows(root, "bank_accounts")
    customers = {c["customer_id"]: c for c in rows(root, "bank_customers")}
    rates = latest_rates(root)
    sender: dict[str, dict] = {}
    for a in sorted(accounts, key=lambda a: a["account_id"]):
        if a["customer_id"] in customers:
            sender.setdefault(a["account_number"], a)
    spent: dict[tuple, D] = {}
    for t in distinct_by(rows(root, "ledger_txns"), "transaction_id"):
        if t["status"] == "completed" and t["amount_kzt"] is not None and t["from_account_id"] is not None:
            k = (t["from_account_id"], t["created_at"].date())
            spent[k] = CTX.add(spent.get(k, D(0)), t["amount_kzt"])
    out = {}
    for r in sorted(distinct_by(rows(root, "transfer_requests"), "request_seq"), key=lambda r: r["request_seq"]):
        s = sender.get(r["from_account"])
        rate = D(1) if r["currency"] == "KZT" else rates.get((r["currency"], "KZT"))
        if s is None or rate is None or r["amount"] is None:
            continue
        kzt = CTX.multiply(r["amount"], rate)
        k = (s["account_id"], r["requested_at"].date())
        before = spent.get(k, D(0))
        lim = customers[s["customer_id"]]["daily_limit_kzt"]
        ok = lim is None or CTX.add(before, kzt) <= lim
        if ok:
            spent[k] = CTX.add(before, kzt)
        out[r["request_seq"]] = (s["account_id"], before, ok)
    return out


def effective_stmt_ids(root: str) -> set[int]:
    """Statement ids that take effect, replaying each session by hand."""
    by_session: dict[int, list[dict]] = {}
    for s in rows(root, "db_statements"):
        by_session.setdefault(s["session_id"], []).append(s)
    eff: set[int] = set()
    for stmts in by_session.values():
        block = None
        for s in sorted(stmts, key=lambda s: s["stmt_id"]):
            c = s["command"]
            if c == "BEGIN":
                if block is None:
                    block = {"ids": [], "marks": [], "aborted": False}
            elif c in ("COMMIT", "ROLLBACK"):
                if block is not None and c == "COMMIT" and not block["aborted"]:
                    eff.update(block["ids"])
                block = None
            elif c in ("SAVEPOINT", "ROLLBACK TO", "RELEASE"):
                if block is None or block["aborted"]:
                    continue
                names = [m[0] for m in block["marks"]]
                if c == "SAVEPOINT":
                    block["marks"].append((s["savepoint_name"], len(block["ids"])))
                elif s["savepoint_name"] not in names:
                    block["aborted"] = True
                else:
                    i = len(names) - 1 - names[::-1].index(s["savepoint_name"])
                    if c == "ROLLBACK TO":
                        block["ids"] = block["ids"][: block["marks"][i][1]]
                        block["marks"] = block["marks"][: i + 1]
                    else:
                        block["marks"] = block["marks"][:i]
            elif block is None:
                eff.add(s["stmt_id"])
            elif not block["aborted"]:
                block["ids"].append(s["stmt_id"])
    return eff


def net_effect(root: str) -> dict[int, tuple]:
    eff = effective_stmt_ids(root)
    out: dict[int, list] = {}
    for s in rows(root, "db_statements"):
        if s["stmt_id"] in eff and s["command"] == "UPDATE" and s["row_key"] is not None:
            cur = out.setdefault(s["row_key"], [None, 0])
            if s["amount"] is not None:
                cur[0] = s["amount"] if cur[0] is None else cur[0] + s["amount"]
            cur[1] += 1
    return {k: tuple(v) for k, v in out.items()}


def role_closure(root: str) -> dict[tuple, int]:
    eff = effective_stmt_ids(root)
    last: dict[tuple, tuple] = {}
    for s in rows(root, "db_statements"):
        if s["stmt_id"] in eff and s["command"] in ("GRANT ROLE", "REVOKE ROLE") \
                and s["grantee"] is not None and s["object_name"] is not None:
            k = (s["grantee"], s["object_name"])
            if k not in last or s["stmt_id"] > last[k][0]:
                last[k] = (s["stmt_id"], s["command"])
    edges: dict[str, set] = {}
    for (m, r), (_, c) in last.items():
        if c == "GRANT ROLE":
            edges.setdefault(m, set()).add(r)
    out = {}
    for start in edges:
        depth, frontier, seen = 0, {start}, {}
        while frontier:
            depth += 1
            nxt = set()
            for x in frontier:
                for r in edges.get(x, ()):
                    if r not in seen:
                        seen[r] = depth
                        nxt.add(r)
            frontier = nxt
        for r, d in seen.items():
            out[(start, r)] = d
    return out


def effective_grants(root: str) -> dict[tuple, bool]:
    """(principal, privilege, table) -> direct, replaying grants by hand."""
    eff = effective_stmt_ids(root)
    stmts = rows(root, "db_statements")
    tables = {s["object_name"] for s in stmts if s["command"] in ("GRANT", "REVOKE")
              and s["object_name"] is not None and s["object_name"] != "ALL TABLES"}
    last: dict[tuple, tuple] = {}
    for s in stmts:
        if s["stmt_id"] not in eff or s["command"] not in ("GRANT", "REVOKE"):
            continue
        if s["grantee"] is None or s["object_name"] is None or s["privilege"] is None:
            continue
        privs = ["SELECT", "INSERT", "UPDATE", "DELETE"] if s["privilege"] == "ALL" else [s["privilege"]]
        objs = sorted(tables) if s["object_name"] == "ALL TABLES" else [s["object_name"]]
        for p in privs:
            for o in objs:
                k = (s["grantee"], p, o)
                if k not in last or s["stmt_id"] > last[k][0]:
                    last[k] = (s["stmt_id"], s["command"])
    direct = {k for k, (_, c) in last.items() if c == "GRANT"}
    closure = role_closure(root)
    out = {k: True for k in direct}
    for (member, role) in closure:
        for (g, p, o) in direct:
            if g == role and (member, p, o) not in out:
                out[(member, p, o)] = False
    return out


def movements(root: str) -> list[dict]:
    """Completed transactions with an amount, each once, in order of time and id."""
    moved = [t for t in distinct_by(rows(root, "ledger_txns"), "transaction_id") if t["status"] == "completed" and t["amount"] is not None]
    return sorted(moved, key=lambda t: (t["created_at"], t["transaction_id"]))


def rule_breaches(root: str) -> dict[tuple, D]:
    """(transaction_id, rule) -> excess, replaying the history movement by movement."""
    accounts = {a["account_id"]: a for a in rows(root, "bank_accounts")}
    limits = {c["customer_id"]: c["daily_limit_kzt"] for c in rows(root, "bank_customers")}
    balance = {i: a["balance"] for i, a in accounts.items()}
    spent: dict[tuple, D] = {}
    out = {}
    for t in movements(root):
        source, target, day = t["from_account_id"], t["to_account_id"], (t["from_account_id"], t["created_at"].date())
        if t["type"] == "transfer" and source in accounts:
            if balance[source] is not None and balance[source] < t["amount"]:
                out[t["transaction_id"], "insufficient_funds"] = t["amount"] - balance[source]
            limit = limits.get(accounts[source]["customer_id"])
            salary = (t["description"] or "").startswith("Salary: ")
            if limit is not None and t["amount_kzt"] is not None and not salary and spent.get(day, D(0)) + t["amount_kzt"] > limit:
                out[t["transaction_id"], "daily_limit_exceeded"] = spent.get(day, D(0)) + t["amount_kzt"] - limit
        spent[day] = spent.get(day, D(0)) + (t["amount_kzt"] or 0)
        for account, change in ((source, -t["amount"]), (target, t["amount"])):
            if balance.get(account) is not None:
                balance[account] += change
    return out


def blocked_funds(root: str) -> dict[int, tuple]:
    """account_id -> (reached_at, transaction_id), reading the transfers once in order of time."""
    blocked = {c["customer_id"] for c in rows(root, "bank_customers") if c["status"] == "blocked"}
    accounts = {a["account_id"]: a["customer_id"] in blocked for a in rows(root, "bank_accounts")}
    out: dict[int, tuple] = {}
    for t in movements(root):
        source, target = t["from_account_id"], t["to_account_id"]
        if t["type"] != "transfer" or t["amount"] <= 0 or source not in accounts or accounts.get(target, True):
            continue
        if accounts[source] or (source in out and out[source][0] < t["created_at"]):
            out.setdefault(target, (t["created_at"], t["transaction_id"]))
    return out


def unauthorised_updates(root: str) -> set[int]:
    """Ids of effective UPDATEs without the privilege, keeping the current grants while reading the log."""
    eff = effective_stmt_ids(root)
    roles: dict[str, set] = {}
    latest: dict[tuple, tuple] = {}
    out = set()
    for s in sorted((s for s in rows(root, "db_statements") if s["stmt_id"] in eff), key=lambda s: s["stmt_id"]):
        command, name = s["command"], s["object_name"]
        if command == "UPDATE" and s["username"] is not None and name is not None:
            held, todo = {s["username"]}, [s["username"]]
            while todo:
                new = roles.get(todo.pop(), set()) - held
                held |= new
                todo.extend(new)
            last = [max(latest.get((h, name), (-1, "")), latest.get((h, "ALL TABLES"), (-1, ""))) for h in held]
            if not any(c == "GRANT" for _, c in last):
                out.add(s["stmt_id"])
        elif s["grantee"] is None or name is None:
            continue
        elif command == "GRANT ROLE":
            roles.setdefault(s["grantee"], set()).add(name)
        elif command == "REVOKE ROLE":
            roles.get(s["grantee"], set()).discard(name)
        elif command in ("GRANT", "REVOKE") and s["privilege"] in ("UPDATE", "ALL"):
            latest[s["grantee"], name] = (s["stmt_id"], command)
    return out
