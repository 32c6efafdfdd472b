"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation alternates between user and assistant, starts with
the user and ends with the assistant; a system turn may open it. Turns are
kept, given the other role, deleted or inserted, as cheaply as possible.

The turns of a conversation become symbols: the role's initial and the
fault. What it costs to finish from each of the four states of a repaired
conversation is a vector that a turn's min-plus matrix carries backwards.
Equal consecutive symbols form a run, and a run is crossed with the binary
powers of its matrix, which are cached. The edits are then read off forwards,
the least letter first wherever several are cheapest.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlake.llm.storage import written

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
WHITE = " \t\n\x0b\x0c\r"
FAULTS = ("", "blank", "duplicate", "truncated")

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_SPEAK = (2, 2, 3, 2)  # the state after the only role that may be inserted or assigned
_KEEP = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_END = (0, 2 * INSERT, INSERT, 0)
_NEVER = 1 << 60
# Runs, or turns of one run, whose costs are held at once.
_BLOCK = 1024


def symbol(initial: str, fault: int) -> int:
    """The code of a turn: 0 if it must go, else its role's initial and whether it is cut off."""
    return 0 if fault in (1, 2) else 1 + 2 * ("sua".find(initial) + 1 if initial else 0) + (fault == 3)


def _choices(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of what can be done with a turn, in the order of the letters."""
    yield "D", DELETE, state
    if code:
        extra = CUT_OFF * ((code - 1) % 2)
        kept = _KEEP.get(" sua"[(code - 1) // 2], (None,) * 4)[state]
        if kept is not None:
            yield "K", extra, kept
        yield "R", RELABEL + extra, _SPEAK[state]


def _times(left: tuple, right: tuple) -> tuple:
    return tuple(tuple(min(a + right[k][j] for k, a in enumerate(row)) for j in range(4)) for row in left)


@lru_cache(maxsize=None)
def _power(code: int, k: int) -> tuple:
    """The min-plus matrix of 2^k equal turns, each with any insertions before it."""
    if k:
        return _times(_power(code, k - 1), _power(code, k - 1))
    rows = []
    for state in range(4):
        row, at = [_NEVER] * 4, state
        for inserted in range(4):
            for _, cost, after in _choices(code, at):
                row[after] = min(row[after], cost + INSERT * inserted)
            at = _SPEAK[at]
        rows.append(tuple(row))
    return tuple(rows)


def _before(code: int, length: int, after: tuple) -> tuple:
    """Costs to finish before a run, from those after it."""
    k = 0
    while length:
        if length & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(code, k))
        length, k = length >> 1, k + 1
    return after


def _edit_run(code: int, length: int, after: tuple, state: int) -> tuple[str, int]:
    """The edits of one run, block by block, and the state that they lead to."""
    out = []
    for start in range(0, length, _BLOCK):
        stop = min(start + _BLOCK, length)
        costs = [_before(code, length - stop, after)]
        for _ in range(start, stop):
            costs.append(_before(code, 1, costs[-1]))
        for now, then in zip(costs[:0:-1], costs[-2::-1]):
            while True:
                best = [(letter, to) for letter, cost, to in _choices(code, state) if cost + then[to] == now[state]]
                said = _SPEAK[state]
                if INSERT + now[said] == now[state] and not (best and best[0][0] == "D"):
                    out.append("I")
                    state = said
                    continue
                out.append(best[0][0])
                state = best[0][1]
                break
    return "".join(out), state


def cheapest_edits(codes: Sequence[int], lengths: Sequence[int]) -> str:
    """The letters of the cheapest edits of a conversation given as runs of symbols.

    D deletes a turn, I inserts one, K keeps one and R gives one the other
    role; of equally cheap edits the ones that sort first are taken.
    """
    ends = [_END]
    for stop in range(len(codes), 0, -_BLOCK):
        cost = ends[-1]
        for i in range(stop - 1, max(stop - _BLOCK, 0) - 1, -1):
            cost = _before(codes[i], lengths[i], cost)
        ends.append(cost)
    out, state, start = [], 0, 0
    for after in ends[-2::-1]:
        # Blocks were counted from the end, so the first one may be short.
        stop = start + ((len(codes) - start - 1) % _BLOCK + 1 if start < len(codes) else 0)
        costs = [after]
        for i in range(stop - 1, start, -1):
            costs.append(_before(codes[i], lengths[i], costs[-1]))
        for i in range(start, stop):
            letters, state = _edit_run(codes[i], lengths[i], costs.pop(), state)
            out.append(letters)
        start = stop
    while _END[state]:
        out.append("I")
        state = _SPEAK[state]
    return "".join(out)


_remembered = lru_cache(maxsize=100_000)(cheapest_edits)


def _rows(batches: Iterator, columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def _solve(batches: Iterator) -> Iterator:
    """Edits and faults of each conversation, whose turns arrive together and in order."""
    import pyarrow as pa

    def solved() -> Iterator[tuple]:
        for conversation, turns in groupby(_rows(batches, ["conv_id", "initial", "fault"]), itemgetter(0)):
            faults = bytearray()
            codes, lengths = array("B"), array("q")
            for _, initial, fault in turns:
                faults.append(48 + fault)
                code = symbol(initial, fault)
                if codes and codes[-1] == code:
                    lengths[-1] += 1
                else:
                    codes.append(code)
                    lengths.append(1)
            short = len(faults) <= 64
            edits = _remembered(tuple(codes), tuple(lengths)) if short else cheapest_edits(codes, lengths)
            yield conversation, edits, faults.decode()

    found = solved()
    while some := list(islice(found, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*some), (pa.int64(), pa.string(), pa.string()))], ["conv_id", "edits", "faults"])


EDITED = ("conv_id long, position long, edit string, fault string, turn long, role string, text string, "
          "repaired_role string")


def _apply(batches: Iterator) -> Iterator:
    """One row per edit. Each conversation's turns follow the row that holds its edits."""
    import pyarrow as pa

    names = [part.split()[0] for part in EDITED.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    out, held = [], 0
    rows = _rows(batches, ["conv_id", "edits", "faults", "turn", "role", "text"])
    for conversation, turns in groupby(rows, itemgetter(0)):
        _, edits, faults, *_ = next(turns)
        state, fault = 0, iter(faults)
        for position, edit in enumerate(edits):
            turn, role, text, found = (None, None, "", None) if edit == "I" else (
                *next(turns)[3:], FAULTS[int(next(fault))] or None)
            said = None
            if edit == "K":
                said, state = role, _KEEP[role[0]][state]
            elif edit in "RI":
                state = _SPEAK[state]
                said = "user" if state == 2 else "assistant"
            out.append((conversation, position, edit, found, turn, role, text, said))
            held += len(text)
            if held > 4_000_000 or len(out) == 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out, held = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations in ``turns`` (conv_id, turn, role, text).

    Returns one row per edit: conv_id, position (from 0), edit (K, R, D or
    I), fault (blank, duplicate, truncated or NULL), the turn's own turn,
    role and text (NULL, NULL and '' if inserted) and repaired_role, NULL for
    deleted turns. The rows of a conversation stand together and in order.

    A turn is blank without any character but white space, a duplicate if
    role and text stand earlier, truncated if it does not end in ``.``, ``!``
    or ``?``. Blank and duplicate turns are deleted. Turns are taken by turn,
    NULL first, then role and text. NULL text and roles count as empty; a
    turn without a known role cannot keep it. Rows with a NULL conv_id form a
    conversation. Other columns are ignored; no rows give no edits.

    One task reads a whole conversation in order but holds only one letter
    and one digit per turn, so very long ones need time, not memory.
    """
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    ended = F.rtrim("text", F.lit(WHITE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(ended == "", 1).when(again, 2).when(~F.substr(ended, F.lit(-1)).isin(*".!?"), 3).otherwise(0)
    faulty = plain.repartition("conv_id").withColumn("fault", fault).withColumn("initial", F.substr(
        "role", F.lit(1), F.lit(1)))
    edits = written(faulty.sortWithinPartitions(*order).select("conv_id", "initial", "fault").mapInArrow(
        _solve, "conv_id long, edits string, faults string"), "edits")
    both = plain.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("edits").isNull(), *order[1:]).select(
        "conv_id", "edits", "faults", "turn", "role", "text").mapInArrow(_apply, EDITED)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def repair_report(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the edits and a digest of its repaired turns.

    ``edits`` comes straight from ``repair_conversations``. gaps counts the
    missing numbers between the least and greatest turn, illegal the
    neighbouring turns whose roles may not follow each other. The digest is
    the SHA-256 of the repaired ``role:text`` lines.
    """

    def report(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def reports() -> Iterator[tuple]:
            columns = ["conv_id", "edit", "fault", "turn", "role", "text", "repaired_role"]
            for conversation, rows in groupby(_rows(batches, columns), itemgetter(0)):
                count, numbers, least, last = dict.fromkeys(FAULTS, 0), 0, None, None
                illegal, cost, before, audit, digest, joint = 0, 0, None, bytearray(), hashlib.sha256(), b""
                for _, edit, fault, turn, role, text, said in rows:
                    audit += edit.encode()
                    cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit]
                    cost += CUT_OFF * (fault == "truncated" and edit != "D")
                    if said is not None:
                        digest.update(joint + f"{said}:{text}".encode())
                        joint = b"\n"
                    if edit == "I":
                        continue
                    count[fault or ""] += 1
                    if turn is not None:
                        least = turn if least is None else least
                        numbers += turn != last
                        last = turn
                    if before is not None:
                        illegal += before + role[:1] not in ("su", "ua", "au")
                    before = role[:1]
                gaps = 0 if last is None else last - least + 1 - numbers
                yield (conversation, gaps, *(count[f] for f in FAULTS[1:]), illegal, cost, audit.decode(),
                       digest.hexdigest())

        found = reports()
        names = [part.split()[0] for part in REPORT.split(", ")]
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 7 else pa.string())
                                              for i, c in enumerate(zip(*some))], names)

    return edits.mapInArrow(report, REPORT)
