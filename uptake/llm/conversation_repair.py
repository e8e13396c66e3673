"""Repairing the order of roles in conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with the assistant: ``(s?(ua)+)?`` in the
first letters of the roles. Turns are kept, get another role, are deleted, or
empty ones are inserted.

1. Spark marks blank, repeated and truncated turns and streams each
   conversation's turns in order; only one letter a turn is gathered.
2. The letters are aligned with the alternating string of each feasible length
   by the table of Wagner and Fischer. An alignment that is found at once bounds
   the cost, and Ukkonen's band leaves out the cells that can't be below it.
   Among lengths of equal cost the audits read back from the table decide.
3. Long conversations are aligned in stretches. The string alternates, so all
   that the next stretch needs to know is which role came last.
4. A second stream applies the audits to the full texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import cut_lineage, ship_package

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
STRETCH = 16
_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 40
# The last role of what is repaired so far ("" for none), and the edits that
# end a conversation soundly after it.
_CLOSING = {"": "", "s": "II", "u": "I", "a": ""}

_FINDINGS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _ordered(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns, null roles and texts as one space, with what orders them."""
    text = F.coalesce(F.col(text_col), F.lit(" "))
    return turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), text.alias("text"),
        F.substring(text, 1, 40).alias("head"), F.unhex(F.sha2(text, 256)).alias("digest"))


def conversation_audits(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Turns are taken by turn number, null ones first, then by role and text; a
    null role or text counts as one space, and null conversation ids as one id.
    A turn's first fault counts: blank (no character but spaces), duplicate (an
    earlier turn has its role and text) or truncated (the last character that is
    no space isn't one of ``.!?``). ``gaps`` counts the turn numbers missing
    between the least and the greatest, ``illegal`` the neighbours whose roles
    don't begin with su, ua or au.

    ``audit`` has one letter for each edit in order: K keeps a turn at no cost, R
    makes it a user's or assistant's (3), D deletes it (4; blank and duplicate
    turns must be), I inserts an empty one (3). Truncated turns that stay cost 3
    more. Of equally cheap audits the first in ASCII order is given.

    Returns for each conversation of ``turns`` its id, gaps, blank, duplicate,
    truncated, illegal, cost and audit; an empty table has none.
    """
    ship_package(turns.sparkSession)
    body = F.rtrim("text", F.lit(_SPACE))
    said = Window.partitionBy("conv", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    marked = (
        _ordered(turns, conv_col, turn_col, role_col, text_col)
        .withColumn("fault", F.when(body == "", "b").when(F.substring(body, -1, 1).isin(*".!?"), "w").otherwise("t"))
        .drop("text").repartition("conv")
        .withColumn("fault", F.when((F.col("fault") != "b") & (F.row_number().over(said) > 1), "d").otherwise(F.col("fault")))
        .sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "head", "digest")
        .select("conv", "turn", F.substring("role", 1, 1).alias("initial"), "fault"))
    conv_type = turns.schema[conv_col].dataType.simpleString()
    return cut_lineage(marked.mapInArrow(_audit_stream, f"conv {conv_type}, {_FINDINGS}")).withColumnRenamed(
        "conv", conv_col)


def repaired_turns(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns after their conversations' audits: id, position (from 0), role
    and text. Conversations that lose all turns have no row."""
    types = [turns.schema[conv_col].dataType.simpleString(), "bigint", "string", "string"]
    schema = ", ".join(map(" ".join, zip([conv_col, "position", "role", "text"], types)))
    return _with_audits(turns, audits, conv_col, turn_col, role_col, text_col).mapInArrow(_repair_stream, schema)


def repaired_digests(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of each repaired conversation: its ``role:text`` lines, joined by
    line feeds. It is updated turn by turn, so no conversation is held whole."""
    conv_type = turns.schema[conv_col].dataType.simpleString()
    return _with_audits(turns, audits, conv_col, turn_col, role_col, text_col).mapInArrow(
        _digest_stream, f"{conv_col} {conv_type}, repaired_sha256 string")


def _with_audits(turns: DataFrame, audits: DataFrame, *columns: str) -> DataFrame:
    """Each conversation's audit, followed by its turns in order."""
    ship_package(turns.sparkSession)
    first = audits.select(F.col(columns[0]).alias("conv"), F.col("audit"))
    return first.unionByName(_ordered(turns, *columns), allowMissingColumns=True).repartition(
        "conv").sortWithinPartitions(
        "conv", F.isnull("audit"), F.asc_nulls_first("turn"), "role", "head", "digest").select(
        "conv", "audit", "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], names: list[str], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of some 4,096 rows or 4 MB."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = list(zip(*held))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], type=conv_type), *map(pa.array, columns[1:])], names)

    for row in rows:
        held.append(row)
        size += 1024 + len(row[-1])
        if size > 4 << 20:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _peek(batches: Iterator[pa.RecordBatch]) -> tuple[Iterator[pa.RecordBatch], pa.DataType]:
    """The batches, and the type of their first column."""
    first = next(batches, None)
    if first is None:
        return iter(()), pa.null()

    def again():
        yield first
        yield from batches

    return again(), first.schema.types[0]


def _audit_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches, conv_type = _peek(batches)

    def audits():
        for conv, turns in groupby(_rows(batches), itemgetter(0)):
            least = greatest = None
            distinct, illegal, before, tape = 0, 0, None, bytearray()
            counts = dict.fromkeys("bdtw", 0)
            for _, turn, initial, fault in turns:
                if turn is not None and turn != greatest:
                    least, greatest, distinct = turn if least is None else least, turn, distinct + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                counts[fault] += 1
                letter = initial if initial and initial in "sua" else "o"
                tape.append(ord("x" if fault in "bd" else letter.upper() if fault == "t" else letter))
            gaps = greatest - least + 1 - distinct if distinct else 0
            yield conv, gaps, counts["b"], counts["d"], counts["t"], illegal, *cheapest_edits(tape.decode())

    return _in_batches(audits(), [column.split()[0] for column in f"conv, {_FINDINGS}".split(", ")], conv_type)


def cheapest_edits(tape: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation.

    ``tape`` has a letter for each turn: s, u, a or o (any other) for its role, in
    upper case if it is truncated, or x if it must be deleted.
    """
    # By last role: cost, order of the audits so far, and these in links.
    ends = {"": (0, 0, None)}
    for at in range(0, len(tape), STRETCH):
        best = {}
        for (before, last), (cost, audit) in stretch_edits(tape[at:at + STRETCH]).items():
            if before in ends:
                so_far, order, links = ends[before]
                way = (so_far + cost, order, audit, links)
                if last not in best or way[:3] < best[last][:3]:
                    best[last] = way
        # No audit is the beginning of another, so earlier letters decide first.
        order = sorted(best, key=lambda last: best[last][1:3])
        ends = {last: (best[last][0], order.index(last), best[last][2:]) for last in best}
    cost, _, last = min((cost + INSERT * len(_CLOSING[last]), order, last) for last, (cost, order, _) in ends.items())
    parts, links = [_CLOSING[last]], ends[last][2]
    while links:
        parts.append(links[0])
        links = links[1]
    return cost, "".join(reversed(parts))


def _at_once(turns: str, last: str) -> int:
    """Cost of a repair that takes turn by turn what is cheapest there."""
    cost = 0
    for turn in turns:
        role = turn.lower()
        if turn == "x":
            cost += DELETE
            continue
        cost += TRUNCATED * (turn != role)
        if role == "s" and not last:
            last = "s"
            continue
        wanted = "a" if last == "u" else "u"
        cost += REROLE * (role != wanted)
        last = wanted
    return cost


@lru_cache(maxsize=1 << 16)
def stretch_edits(turns: str) -> dict[tuple[str, str], tuple[int, str]]:
    """For each role before a stretch and each last role after it, the cost and
    the audit of the cheapest edits. Turns are inserted before others only."""
    n = len(turns)
    # Another last role costs one more insertion and one more change of role.
    most = max(_at_once(turns, last) for last in _CLOSING) + INSERT + REROLE
    found: dict[tuple[str, str], tuple[int, str]] = {}

    def offer(before: str, last: str, cost: int, audit: str) -> None:
        if (before, last) not in found or (cost, audit) < found[before, last]:
            found[before, last] = cost, audit

    for last, other in ("ua", "au"):
        # costs[i][r]: turns i and later against the last r letters of the string.
        costs = [[_NEVER] * (n + most // INSERT + 2) for _ in range(n + 1)]
        after_system = [row[:] for row in costs]
        costs[n][0] = 0
        for i in range(n - 1, -1, -1):
            turn, role, here, below = turns[i], turns[i].lower(), costs[i], costs[i + 1]
            stays = _NEVER if turn == "x" else TRUNCATED * (turn != role)
            for r in range(max(0, n - i - most // DELETE), n - i + most // INSERT + 1):
                cost = DELETE + below[r]
                if r:
                    change = 0 if role == (last if r % 2 else other) else REROLE
                    cost = min(cost, stays + change + below[r - 1], INSERT + here[r - 1])
                here[r] = cost
                after_system[i][r] = min(DELETE + after_system[i + 1][r], stays + below[r] if role == "s" else _NEVER)

        def audit(i: int, r: int, system: bool) -> str:
            """The first cheapest edits in ASCII order from a cell on."""
            edits = []
            while i < n:
                here, below = (after_system if system else costs)[i][r], (after_system if system else costs)[i + 1][r]
                if here == DELETE + below:
                    edits.append("D")
                elif system:
                    edits.append("K")
                    system = False
                elif here == INSERT + costs[i][r - 1]:
                    edits.append("I")
                    r, i = r - 1, i - 1
                else:
                    edits.append("K" if turns[i].lower() == (last if r % 2 else other) else "R")
                    r -= 1
                i += 1
            return "".join(edits)

        for r, cost in enumerate(costs[0]):
            if cost <= most:
                begins = last if r % 2 else other
                for before in _CLOSING:
                    if not r or begins == ("a" if before == "u" else "u"):
                        offer(before, last if r else before, cost, audit(0, r, False))
            cost = after_system[0][r]
            if cost <= most and (not r or (last if r % 2 else other) == "u"):
                offer("", last if r else "s", cost, audit(0, r, True))
    return found


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, role, text) of each repaired turn; role None begins a conversation."""
    audit, at, last = "", 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, last
        while audit[at:at + 1] == "I":
            last = "a" if last == "u" else "u"
            at += 1
            yield conv, "user" if last == "u" else "assistant", ""

    for conv, new_audit, role, text in _rows(batches):
        if new_audit is not None:
            audit, at, last = new_audit, 0, ""
            yield conv, None, None
            continue
        yield from inserted()
        edit, at = audit[at], at + 1
        if edit == "R":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            last = role[:1]
            yield conv, role, text
        # What is inserted at the end follows no later turn.
        if len(audit) - at <= 2 and set(audit[at:]) == {"I"}:
            yield from inserted()


def _repair_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches, conv_type = _peek(batches)

    def turns():
        for conv, role, text in _repaired(batches):
            position = -1 if role is None else position + 1
            if role is not None:
                yield conv, position, role, text

    return _in_batches(turns(), ["conv", "position", "role", "text"], conv_type)


def _digest_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches, conv_type = _peek(batches)

    def digests():
        for conv, turns in groupby(_repaired(batches), itemgetter(0)):
            digest, between = hashlib.sha256(), b""
            for _, role, text in turns:
                if role is not None:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield conv, digest.hexdigest()

    return _in_batches(digests(), ["conv", "repaired_sha256"], conv_type)
