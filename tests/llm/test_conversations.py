"""Conversation repair against a brute-force search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from quotelens.llm.conversations import cheapest_repair, repair_plans, repaired_turns, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, place long, code string"


def brute_force(faults: str, roles: str) -> tuple[int, str, str]:
    """Least (cost, edits) with the roles that result, over all edits with at most two inserted turns in a row.

    Faults: `.` none, `b` blank, `d` duplicate, `t` truncated.
    """

    @lru_cache(None)
    def rest(i: int, written: str, inserted: int) -> tuple[int, str, str]:
        last = written[-1:]
        ways = [(0, "", "")] if i == len(roles) and last in ("", "a") else []
        fits = lambda role: role == "s" and not last or role == {"u": "a"}.get(last, "u")
        add = lambda cost, edit, role, then: ways.append((cost + then[0], edit + then[1], role + then[2]))
        if inserted < 2:
            for role in "ua":
                if fits(role):
                    add(3, "I", role, rest(i, role, inserted + 1))
        if i < len(roles):
            add(4, "D", "", rest(i + 1, last, 0))
            if faults[i] in ".t":
                extra = 3 * (faults[i] == "t")
                if fits(roles[i]):
                    add(extra, "K", roles[i], rest(i + 1, roles[i], 0))
                for role in "ua":
                    if fits(role):
                        add(3 + extra, "R", role, rest(i + 1, role, 0))
        return min(ways, default=(10**9, "", ""))

    return rest(0, "", 0)


def codes(faults: str, roles: str) -> bytes:
    return bytes(4 * ".bdt".index(f) + "sua?".index(r if r in "sua" else "?") for f, r in zip(faults, roles))


def test_cheapest_repairs_match_brute_force():
    pick = random.Random(3)
    for n in [*range(8)] * 40 + [15, 16, 17, 33, 70, 200]:
        faults, roles = "".join(pick.choices(".bdt", (6, 1, 1, 2), k=n)), "".join(pick.choices("suax", (1, 4, 4, 1), k=n))
        assert cheapest_repair(codes(faults, roles)) == brute_force(faults, roles)[:2], (faults, roles)


def test_long_conversations_take_time_in_proportion():
    cost, audit = cheapest_repair(codes("." * 9_000, "uua" * 3_000))
    assert len(audit) >= 9_000 and cost == 3 * audit.count("I") + 3 * audit.count("R") + 4 * audit.count("D")


def expected(rows):
    """Plan and repaired text of one conversation's (turn, role, text) rows, in plain Python."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode(), (r[2] or "").encode()))
    rows = [(t, role or "", text or "") for t, role, text in rows]
    faults, seen = "", set()
    for _, role, text in rows:
        content = text.rstrip(" \t\n\v\f\r")
        faults += "b" if not content else "d" if (role, text) in seen else "." if content[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(role[:1] or "?" for _, role, _ in rows)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    cost, audit, _ = brute_force(faults, initials)
    out, at, written = [], 0, ""
    for edit in audit:
        role = {"u": "assistant"}.get(written[-1:], "user")
        if edit != "I":
            _, own, text = rows[at]
            at += 1
        if edit == "D":
            continue
        if edit == "K":
            role = own
        out.append(f"{role}:{'' if edit == 'I' else text}")
        written += role[0]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(x) for x in "bdt"), illegal, cost, audit), "\n".join(out)


def test_conversations_match_brute_force(spark):
    pick = random.Random(8)
    texts = ["Yes.", "Really?", "No", "é!", "", " \t", None, "a. ", "Two\nlines."]
    talks = {}
    for conv in [None, *range(60)]:
        n = pick.choice((1, 2, 3, 4, 7))
        talks[conv] = [(pick.choice((None, *range(9))), pick.choice(("user", "assistant", "system", "tool", "", None)), pick.choice(texts) if pick.random() < 0.3 else f"Turn {pick.random()}.") for _ in range(n)]
    talks[99] = [(k, "user" if k % 3 else "assistant", f"Long {k}{'.' if k % 5 else ''}") for k in range(200)]
    rows = [(conv, *row, 7, "x") for conv, talk in talks.items() for row in talk]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    plans = {r.conv_id: tuple(r)[1:] for r in repair_plans(table).collect()}
    repaired = repaired_turns(table)
    assert repaired.columns == ["conv_id", "step", "role", "text"]
    written = {conv: [] for conv in talks}
    for r in sorted(repaired.collect(), key=lambda r: r.step):
        written[r.conv_id].append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired).collect()}
    assert plans.keys() == talks.keys()
    for conv, talk in talks.items():
        plan, text = expected(talk)
        assert plans[conv] == plan
        assert "\n".join(written[conv]) == text
        assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in written[conv]))
        assert digests.get(conv) == (hashlib.sha256(text.encode()).hexdigest() if text else None)


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert repair_plans(table).collect() == [] == transcript_digests(repaired_turns(table)).collect()
