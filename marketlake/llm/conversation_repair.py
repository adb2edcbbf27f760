"""Repair of conversations with empty, repeated, cut-off or wrongly attributed turns.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant.  For each conversation the cheapest edits that make it
so are searched with iterative-deepening A*: depth first, in ASCII order of the edits' letters,
under a cost bound that grows by one.  The first path that is accepted is therefore the cheapest,
and of equally cheap ones the least.

====== =========================================================== ====
letter edit                                                        cost
====== =========================================================== ====
D      delete a turn (the only way with a blank or repeated one)   2
I      insert an empty user or assistant turn                      5
K      keep a turn                                                 0
R      give a turn to the user or the assistant                    1
====== =========================================================== ====

A turn that stays although its text is cut off costs 5 more.

The search sees a few bytes per turn.  Texts are never gathered: they pass by in order, each
conversation behind its own plan, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import new_run_folder

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
# What the last turn so far was: none yet, or one whose role starts with this letter.
_STATES = ("", "s", "u", "a")
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_SPACES = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _due(last: str) -> str:
    """Which of user and assistant may speak after ``last``."""
    return "a" if last == "u" else "u"


def _least_costs(roles: str, faults: str) -> list[dict[str, int]]:
    """A lower bound for the cost from each turn on, by the role that spoke last.

    It is the exact cost of an easier task: without insertions, and with any role at the end.
    """
    after = dict.fromkeys(_STATES, 0)
    bounds = [after]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        stays = CUT_OFF if fault == "t" else 0
        now = {}
        for last in _STATES:
            costs = [DELETE + after[last]]
            if fault not in "bd":
                costs.append(REROLE + stays + after[_due(last)])
                if role in _FOLLOWS[last]:
                    costs.append(stays + after[role])
            now[last] = min(costs)
        bounds.append(now)
        after = now
    return bounds[::-1]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The cost and the letters of the edits that repair a conversation.

    ``roles`` has the first letter of each turn's role (any other character for none), ``faults``
    one of b (blank), d (repeated), t (cut off) and - (none) per turn.
    """
    least = _least_costs(roles, faults)
    failed: dict[tuple[int, str], int] = {}  # the most that was left to spend here, in vain
    bound = least[0][""]
    while True:
        edits: list[str] = []
        stack = [(0, "", bound, iter("DIKR"))]
        while stack:
            turn, last, left, untried = stack[-1]
            if turn == len(roles) and last in ("", "a"):
                return bound, "".join(edits)
            for edit in untried:
                if edit == "I":
                    step = (turn, _due(last), left - INSERT)
                elif turn == len(roles):
                    continue
                elif edit == "D":
                    step = (turn + 1, last, left - DELETE)
                elif faults[turn] in "bd":
                    continue
                else:
                    stays = left - (CUT_OFF if faults[turn] == "t" else 0)
                    if edit == "R":
                        step = (turn + 1, _due(last), stays - REROLE)
                    elif roles[turn] in _FOLLOWS[last]:
                        step = (turn + 1, roles[turn], stays)
                    else:
                        continue
                if step[2] >= least[step[0]][step[1]] and step[2] > failed.get(step[:2], -1):
                    edits.append(edit)
                    stack.append((*step, iter("DIKR")))
                    break
            else:
                failed[turn, last] = left
                stack.pop()
                if edits:
                    edits.pop()
        bound += 1


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def _packed(rows: Iterable[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    for part in itertools.batched(rows, most):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def _conv_id_type(batches: Iterable[pa.RecordBatch]) -> tuple[pa.DataType, Iterable[pa.RecordBatch]]:
    batches = iter(batches)
    first = next(batches, None)
    return (pa.null(), ()) if first is None else (first.schema.field("conv_id").type, itertools.chain([first], batches))


def _plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan per conversation, from its turns in order."""
    kind, batches = _conv_id_type(batches)

    def plan(turns: Iterable[tuple]) -> tuple:
        numbers, roles, faults = zip(*((turn, role or " ", fault) for _, turn, role, fault in turns), strict=True)
        known = [n for n in numbers if n is not None]
        gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
        illegal = sum(after not in _FOLLOWS.get(before, "") for before, after in itertools.pairwise(roles))
        cost, audit = cheapest_edits("".join(roles), "".join(faults))
        return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit

    schema = pa.schema([("conv_id", kind), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())])
    grouped = itertools.groupby(_rows(batches, "conv_id", "turn", "initial", "fault"), itemgetter(0))
    return _packed(((conv, *plan(turns)) for conv, turns in grouped), schema)


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of each conversation, whose plan comes ahead of its turns."""
    kind, batches = _conv_id_type(batches)

    def repair(conv: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        last, number = "", itertools.count()
        turns = iter(rows)
        for edit in next(turns)[1]:
            role, text = (None, "") if edit == "I" else next(turns)[2:]
            if edit == "D":
                continue
            if edit in "IR":
                role = _ROLES[_due(last)]
            last = role[:1]
            yield conv, next(number), role, text, edit

    schema = pa.schema([("conv_id", kind), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    grouped = itertools.groupby(_rows(batches, "conv_id", "audit", "role", "text"), itemgetter(0))
    return _packed(itertools.chain.from_iterable(repair(conv, rows) for conv, rows in grouped), schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans and repaired turns of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The plans are (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit), one row per
    conversation: missing turn numbers, faulty turns by their first fault, neighbours whose roles
    may not follow each other, and the edits with their cost.  A turn is blank without a character
    other than white space, a duplicate if an earlier one has its role and text, and truncated if it
    doesn't end in ``.``, ``!`` or ``?``.

    The repaired turns are (conv_id, turn, role, text, edit), numbered from 0.  Within a partition
    they come conversation by conversation, in order.

    NULL roles and texts read as one space.  Turns are ordered by number, NULL first, then by role and
    text, so repeated numbers have a defined order.  A NULL ``conv_id`` is one conversation.
    Other columns are ignored.
    """
    spark, folder = turns.sparkSession, new_run_folder(turns.sparkSession, "repair_conversations")
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    # The second window needs no shuffle of its own: its rows share a conversation.
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    bare = F.rtrim("text", F.lit(_SPACES))
    fault = (
        F.when(bare == "", "b")
        .when(F.row_number().over(alike) > 1, "d")
        .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "t")
        .otherwise("-")
    )
    turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumn("place", F.row_number().over(in_order)).withColumn("fault", fault).write.parquet(f"{folder}/turns")
    placed = spark.read.parquet(f"{folder}/turns")

    conv_id = f"conv_id {placed.schema['conv_id'].dataType.simpleString()}"
    seen = placed.select("conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    seen.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_plans, f"{conv_id}, {counts}, audit string").write.parquet(f"{folder}/plans")
    plans = spark.read.parquet(f"{folder}/plans")

    # Place 0 is the plan, which so arrives ahead of the turns that it is for.
    heads = plans.select("conv_id", F.lit(0).alias("place"), "audit")
    both = heads.unionByName(placed.select("conv_id", "place", "role", "text"), allowMissingColumns=True)
    repaired = both.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_apply, f"{conv_id}, turn long, role string, text string, edit string")
    return plans, repaired


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, batches = _conv_id_type(batches)

    def digest(turns: Iterable[tuple]) -> str:
        total = hashlib.sha256()
        for number, (_, role, text) in enumerate(turns):
            total.update(f"{chr(10) if number else ''}{role}:{text}".encode())
        return total.hexdigest()

    grouped = itertools.groupby(_rows(batches, "conv_id", "role", "text"), itemgetter(0))
    return _packed(((conv, digest(turns)) for conv, turns in grouped), pa.schema([("conv_id", kind), ("sha256", pa.string())]))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation.

    ``repaired`` is what ``repair_conversations`` returns, straight from it, since the order of
    its rows counts.  Conversations of which nothing is left are missing.
    """
    return repaired.mapInArrow(_digests, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
