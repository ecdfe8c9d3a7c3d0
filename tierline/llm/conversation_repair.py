"""Repair the structure of conversations with the cheapest edits.

A conversation is well formed if an optional system turn is followed by pairs of a user and
an assistant turn; one without turns is well formed too. Turns can be kept, given the role
that fits, deleted, or inserted without text.

What the cheapest edits are depends only on each turn's role and fault, so a conversation is
reduced to a signature of one letter a turn. Signatures with a common ending share the
automaton nodes of that ending. Each node holds, for every state of the grammar, the lowest
cost from there to the end and its first edits, whose remainder is the next node's. To build
every node once, signatures are range-partitioned and sorted from their last letter: those
with a common ending follow each other, so a task only keeps the nodes of the signature at
hand. Only nodes at the borders of partitions are built twice. Equal signatures also spread
over partitions, however many conversations have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.text import stored

# States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# The state that a kept turn leads to, by state and initial of its role.
KEPT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_ASSISTANT, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_ASSISTANT}
# The state after the turn that is due: an assistant's after a user's, else a user's.
DUE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
ROLE_OF = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Letters of a signature: "-" is a turn that must go; others are the role's initial, in upper case
# if the text is truncated. "x" stands for roles that the grammar lacks.
MUST_GO, OTHER_ROLE = "-", "x"

SPACE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")


class Step(NamedTuple):
    """The cheapest way on from a node and state: total cost, the edits up to and including
    the next turn's, and the state after them."""

    cost: int
    edits: str
    state: int


def _with_inserts(plain: list[Step | None]) -> tuple[Step, ...]:
    """The best step of each state when up to two turns may be inserted first; a third would
    lead back to a state that was passed."""
    best = []
    for state in range(4):
        options, at = [], state
        for inserted in range(3):
            if step := plain[at]:
                options.append(Step(step.cost + inserted * INSERT_COST, "I" * inserted + step.edits, step.state))
            at = DUE[at]
        best.append(min(options))
    return tuple(best)


#: After the last turn: only the start and the end of a pair need no more turns.
END = _with_inserts([Step(0, "", START), None, None, Step(0, "", AFTER_ASSISTANT)])


def node_before(letter: str, after: tuple[Step, ...]) -> tuple[Step, ...]:
    """The node from which ``letter`` leads to the node ``after``. Of equally cheap edits the
    alphabetically first win."""
    plain = []
    for state in range(4):
        options = [Step(DELETE_COST + after[state].cost, "D", state)]
        if letter != MUST_GO:
            extra = TRUNCATED_COST if letter.isupper() else 0
            kept, due = KEPT.get((state, letter.lower())), DUE[state]
            if kept is not None:
                options.append(Step(extra + after[kept].cost, "K", kept))
            options.append(Step(REROLE_COST + extra + after[due].cost, "R", due))
        plain.append(min(options))
    return _with_inserts(plain)


class SuffixAutomaton:
    """The nodes of one signature, of which the next signature reuses those of a common ending."""

    def __init__(self):
        self.ending, self.nodes, self.best = "", [END], (0, "")

    def repair(self, ending: str) -> tuple[int, str]:
        """Cost and edits of a signature given from its last letter to its first."""
        if ending != self.ending:
            shared = len(commonprefix((ending, self.ending)))
            del self.nodes[shared + 1:]
            for letter in ending[shared:]:
                self.nodes.append(node_before(letter, self.nodes[-1]))
            self.ending, edits, state = ending, [], START
            for node in reversed(self.nodes):
                edits.append(node[state].edits)
                state = node[state].state
            self.best = self.nodes[-1][START].cost, "".join(edits)
        return self.best


def signature(turns: list[dict]) -> tuple[str, list[int], int]:
    """Signature, number of turns per fault, and how many neighbours are out of order."""
    letters, seen, faults, illegal, before = [], set(), dict.fromkeys(FAULTS, 0), 0, None
    for turn in turns:
        said, text = (turn["role"], turn["text"]), (turn["text"] or "").rstrip(SPACE)
        initial = (turn["role"] or "")[:1]
        if (START, initial) not in KEPT and initial != "a":
            initial = OTHER_ROLE
        fault = "blank" if not text else "duplicate" if said in seen else "truncated" if text[-1] not in ".!?" else None
        seen.add(said)
        if fault:
            faults[fault] += 1
        letters.append(MUST_GO if fault in FAULTS[:2] else initial.upper() if fault else initial)
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
    return "".join(letters), list(faults.values()), illegal


def apply_edits(turns: list[dict], edits: str) -> list[dict]:
    """The repaired conversation: roles and texts after the edits."""
    out, state, left = [], START, iter(turns)
    for edit in edits:
        turn = None if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "K":
            state = KEPT[state, turn["role"][0]]
            out.append({"role": turn["role"], "text": turn["text"]})
        else:
            state = DUE[state]
            out.append({"role": ROLE_OF[state], "text": turn["text"] if turn else ""})
    return out


SIGNED = "ending string, blank long, duplicate long, truncated long, illegal long"
REPAIRED = "cost long, audit string, messages array<struct<role:string,text:string>>"


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, ``gaps`` (numbers missing between its first and last
    turn), the number of ``blank``, ``duplicate`` and ``truncated`` turns by first fault,
    ``illegal`` (neighbours whose roles do not follow each other), the lowest ``cost``, its
    edits in ``audit`` (K keep, R new role, D delete, I insert) and the repaired ``messages``.

    Turns are taken by number, those without one first, then by role and text. Null texts are
    blank; a null role fits nowhere. Rows without an id form one conversation. Other columns
    are left out, and no rows give no conversations. A conversation is one row of the result,
    so it must fit in memory.
    """
    row = F.struct(F.col(turn_column).cast("long").alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda turn: turn.isNotNull()))
    whole = (turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
             .withColumn("gaps", F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0).cast("long"))))

    @F.arrow_udf(SIGNED)
    def sign(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            rows = []
            for conversation in part.to_pylist():
                letters, faults, illegal = signature(conversation)
                rows.append((letters[::-1], *faults, illegal))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.string()] + [pa.int64()] * 4
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["ending", *FAULTS, "illegal"])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton()
        for batch in batches:
            rows = []
            for ending, conversation in zip(batch["ending"].to_pylist(), batch["turns"].to_pylist()):
                cost, edits = automaton.repair(ending)
                rows.append((cost, edits, apply_edits(conversation, edits)))
            message = pa.struct([("role", pa.string()), ("text", pa.string())])
            types = (pa.int64(), pa.string(), pa.list_(message))
            made = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 3, types)]
            kept = ["id", "gaps", *FAULTS, "illegal"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *made], [*kept, "cost", "audit", "messages"])

    signed = stored(whole.withColumn("signed", sign("turns")).select("id", "turns", "gaps", "signed.*"), "signatures")
    id_type = signed.schema["id"].dataType.simpleString()
    return (signed.repartitionByRange("ending", F.xxhash64("id")).sortWithinPartitions("ending")
            .mapInArrow(repair, f"id {id_type}, gaps long, {SIGNED.partition(', ')[2]}, {REPAIRED}")
            .withColumnRenamed("id", id_column))
