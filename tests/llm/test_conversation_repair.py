"""Conversation repair against a plain search over all edits, on turns made up for the tests."""

import heapq
import random
import re

from tierline.llm.conversation_repair import repair_conversations

TURNS = "conv_id long, turn long, role string, text string, audit string, id string"
SPACE = " \t\n\v\f\r"
ROLES = ("user", "assistant")


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        shown = (text or "").strip(SPACE)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else
                   "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest_repair(turns):
    """Cost, edits and messages by a search that always goes on from the cheapest edits so far."""
    faults, passed, waiting = faults_of(turns), set(), [(0, "", 0, "", ())]
    while True:
        cost, edits, at, roles, said = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, list(said)
        if (at, roles[-2:]) in passed:
            continue
        passed.add((at, roles[-2:]))

        def go_on(price, edit, role, text, step):
            if re.fullmatch("s?(ua)*u?", roles + role[:1]):
                heapq.heappush(waiting, (cost + price, edits + edit, at + step, roles + role[:1], (*said, (role, text))))

        for role in ROLES:
            go_on(2, "I", role, "", 0)
        if at < len(turns):
            _, own, text = turns[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, roles, said))
            if faults[at] not in ("blank", "duplicate"):
                price = faults[at] == "truncated"
                if own:
                    go_on(price, "K", own, text, 1)
                for role in ROLES:
                    go_on(price + 2, "R", role, text, 1)


def test_repair_matches_a_plain_search(spark):
    rng = random.Random(1)
    texts = ["Yes.", "No!", "Why? \n", "and so", "", " \t", None, "Ähm é", "1.", "2.", "3.", "4."]
    rows = []
    for conversation in range(300):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choices(["user", "assistant", "system", "tool", None, ""], [8, 8, 2, 1, 1, 1])[0]
            rows.append((conversation, rng.choices([turn, None, turn // 2, turn + 5], [9, 1, 1, 1])[0], role, rng.choice(texts)))
    rows += [(-1, i, ROLES[i % 2], f"{i}.") for i in range(3001)] + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi.")]
    turns = spark.createDataFrame([(*row, "a", "b") for row in rows], TURNS)
    got = {r.conv_id: r for r in repair_conversations(turns.repartition(5)).collect()}
    assert got.keys() == {row[0] for row in rows}
    assert (got[-1].cost, got[-1].audit) == (2, "K" * 3001 + "I") and len(got[-1].messages) == 3002
    assert (got[None].cost, got[None].audit, got[None].gaps) == (0, "KK", 0)
    for conversation in range(300):
        own = sorted((row[1:] for row in rows if row[0] == conversation),
                     key=lambda turn: [(x is not None, x) if x is not None else (False,) for x in turn])
        r, faults, numbers = got[conversation], faults_of(own), {turn for turn, _, _ in own if turn is not None}
        assert (r.cost, r.audit, [tuple(m) for m in r.messages]) == cheapest_repair(own), own
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [(role or " ")[0] for _, role, _ in own]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert repair_conversations(turns.limit(0)).count() == 0
