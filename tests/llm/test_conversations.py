"""Conversation repair against a search over whole edit strings. The turns are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from tablewise.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string"


def plain(rows):
    """Cost, edits and repaired text of one conversation by comparing complete
    ways to go on, as pairs of cost and edits."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(at, roles, inserts):
        """``roles`` is s, u or a for the last turn kept, or empty."""
        ways = [(0, "", ())] if at == len(rows) and roles in ("", "a") else []
        forced = "a" if roles == "u" else "u"
        name = {"u": "user", "a": "assistant"}[forced]
        if inserts < 3:
            cost, edits, text = best(at, forced, inserts + 1)
            ways.append((cost + 3, "I" + edits, (f"{name}:",) + text))
        if at < len(rows):
            role, text = rows[at]
            cost, edits, rest = best(at + 1, roles, 0)
            ways.append((cost + 4, "D" + edits, rest))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                cost, edits, rest = best(at + 1, forced, 0)
                ways.append((cost + 3 + extra, "R" + edits, (f"{name}:{text}",) + rest))
                if role[:1] == forced or (role[:1] == "s" and not roles):
                    cost, edits, rest = best(at + 1, role[:1], 0)
                    ways.append((cost + extra, "K" + edits, (f"{role}:{text}",) + rest))
        return min(ways, key=lambda w: w[:2], default=(10 ** 9, "", ()))

    cost, edits, text = best(0, "", 0)
    return faults, cost, edits, hashlib.sha256("\n".join(text).encode()).hexdigest()


def made_up(rng, n):
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
             rng.choice(["", " \t", "One.", f"Text {rng.random()}.", f"Text {rng.random()}.", f"cut {rng.random()}", "Two? "])) for _ in range(n)]


@pytest.mark.parametrize("block_bits", [2, 14])
def test_repairs_are_the_cheapest_and_least(spark, block_bits):
    rng = random.Random(7)
    chats = {c: made_up(rng, rng.randrange(1, 14)) for c in range(60)} | {99: made_up(rng, 70)}
    rows = [(c, t, role, text, "own") for c, chat in chats.items() for t, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    edits = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), block_bits=block_bits)
    got = {r.conv_id: r for r in conversations.audit_repairs(edits).collect()}
    assert got.keys() == chats.keys()
    for c, chat in chats.items():
        faults, cost, letters, digest = plain(chat)
        r = got[c]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, letters, digest)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))


def test_odd_turns(spark):
    rows = [(1, None, "user", "First.", "x"), (1, 5, "assistant", "Then.", "x"), (1, 5, "assistant", "Then.", "x"), (1, 8, "user", None, "x"),
            (None, 1, None, "No role.", "x"), (None, 2, "assistant", "Here.", "x"), (2, 3, "user", "é" * 100_000 + "!", "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    edits = conversations.repair_conversations(df)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in conversations.audit_repairs(edits).collect()}
    assert got == {1: (2, 1, 1, 0, 1, 8, "KKDD"), None: (0, 0, 0, 0, 1, 3, "RK"), 2: (0, 0, 0, 0, 0, 3, "KI")}
    turns = edits.where("conv_id = 2").orderBy("position", "step").collect()
    assert [(r.turn, r.role, len(r.text), r.edit) for r in turns] == [(3, "user", 100_001, "K"), (None, "assistant", 0, "I")]
    assert conversations.audit_repairs(conversations.repair_conversations(df.limit(0))).count() == 0
