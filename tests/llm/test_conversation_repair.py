"""Conversation repair against every possible edit. All chats are made up."""

import hashlib
import random

import pytest

from uptake.llm import conversation_repair as cr

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, cost int"


def every_edit(tape):
    """The cheapest audit by trying all edits, at most two insertions in a row."""
    best = (10 ** 9, "")

    def edit(i, last, cost, audit, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(tape) and last in ("", "a"):
            best = min(best, (cost, audit))
        wanted = "a" if last == "u" else "u"
        if inserted < 2:
            edit(i, wanted, cost + 3, audit + "I", inserted + 1)
        if i == len(tape):
            return
        edit(i + 1, last, cost + 4, audit + "D", 0)
        if tape[i] != "x":
            role, cost = tape[i].lower(), cost + 3 * tape[i].isupper()
            if role == wanted or (role == "s" and not last):
                edit(i + 1, role, cost, audit + "K", 0)
            edit(i + 1, wanted, cost + 3, audit + "R", 0)

    edit(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("stretch", [16, 3, 1])
def test_cheapest_edits_equal_every_edit(monkeypatch, stretch):
    monkeypatch.setattr(cr, "STRETCH", stretch)
    draw = random.Random(stretch)
    for _ in range(1500):
        tape = "".join(draw.choices("suaosuauauaxSUAO", k=draw.randint(0, 7)))
        assert cr.cheapest_edits(tape) == every_edit(tape), tape


def test_long_conversations_take_linear_time():
    draw = random.Random(2)
    tape = "".join(draw.choices("uauauauauauxUAs", k=50_000))
    cost, audit = cr.cheapest_edits(tape)
    assert len(audit) - audit.count("I") == len(tape)
    assert cost >= 4 * tape.count("x")


def by_hand(rows):
    """The findings, the repaired turns and their digest of one conversation."""
    rows = sorted(((t is not None, t or 0, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    turns = {t for known, t, *_ in rows if known}
    counts, seen, tape = {"b": 0, "d": 0, "t": 0}, set(), ""
    for _, _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "b" if not body else "d" if (role, text) in seen else "" if body[-1] in ".!?" else "t"
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        tape += "x" if fault in ("b", "d") else letter.upper() if fault else letter
        if fault:
            counts[fault] += 1
    firsts = [r[2][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(firsts, firsts[1:]))
    cost, audit = every_edit(tape)
    repaired, waiting = [], iter(rows)
    for edit in audit:
        wanted = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        _, _, role, text = next(waiting) if edit != "I" else (0, 0, wanted, "")
        if edit != "D":
            repaired.append((role if edit == "K" else wanted, text))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, counts["b"], counts["d"], counts["t"], illegal, cost, audit), repaired, digest


def test_conversations_equal_work_by_hand(spark):
    draw = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", "", "  \n", None, "Yes. ", "ünd", "x" * 200_000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    chats = {c: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 7))]
             for c in [None, *range(60)]}
    chats[61] = [(t, "user" if t % 2 == 0 else "assistant", f"Line {t}.") for t in range(6)]
    rows = [(c, *turn, "clash", 1) for c, turns in chats.items() for turn in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    audits = cr.conversation_audits(turns)
    found = {r[0]: tuple(r)[1:] for r in audits.collect()}
    digests = {r[0]: r[1] for r in cr.repaired_digests(turns, audits).collect()}
    repaired = {}
    for conv, position, role, text in sorted(cr.repaired_turns(turns, audits).collect(), key=lambda r: r[1]):
        repaired.setdefault(conv, []).append((role, text))
    for conv, turns_of in chats.items():
        findings, lines, digest = by_hand(turns_of)
        assert found[conv] == findings
        assert repaired.get(conv, []) == lines
        assert digests[conv] == digest
    assert len(found) == len(digests) == len(chats)
    assert found[61][-1] == "KKKKKK"


def test_an_empty_table_has_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    audits = cr.conversation_audits(turns)
    assert audits.count() == cr.repaired_turns(turns, audits).count() == cr.repaired_digests(turns, audits).count() == 0
