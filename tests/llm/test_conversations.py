"""Conversation repairs against a plain search over all edits.  The turns here are
made up for the tests."""

import hashlib
import heapq
import random

import pytest

from storelens.llm import conversations
from storelens.llm.conversations import NEXT, Trails, repair_codes


def cheapest(codes: str) -> tuple[int, str]:
    """Cost and audit by best-first search; of equal costs the first string leads."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, turn, state = heapq.heappop(heap)
        if turn == len(codes) and state in (0, 3):
            return cost, audit
        if (turn, state) in done:
            continue
        done.add((turn, state))
        role, after = NEXT[state]
        heapq.heappush(heap, (cost + 5, audit + "I", turn, after))
        if turn < len(codes):
            code = codes[turn]
            heapq.heappush(heap, (cost + 2, audit + "D", turn + 1, state))
            if code not in "-=":
                more = cost + 5 * code.isupper()
                heapq.heappush(heap, (more + 1, audit + "R", turn + 1, after))
                if code.lower() == role or (state, code.lower()) == (0, "s"):
                    heapq.heappush(heap, (more, audit + "K", turn + 1, 1 if code in "sS" else after))


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 7])  # 7: most hashes collide
def test_cheapest_audit(monkeypatch, modulus):
    monkeypatch.setattr(conversations, "Trails", lambda: Trails(modulus))
    dice = random.Random(2)
    for n in range(600):
        codes = "".join(dice.choices("suaoSUAO-=" if n % 2 else "uauauUA-=s", k=dice.randint(0, 14)))
        assert repair_codes(codes) == cheapest(codes), codes


def repaired(spark, rows, **options):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    fixed = conversations.repair(turns, **options)
    report = {r.conv_id: tuple(r)[1:] for r in fixed.report.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digests(fixed.turns).collect()}
    texts = {}
    for r in sorted(fixed.turns.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert digests == {k: hashlib.sha256("\n".join(t).encode()).hexdigest() for k, t in texts.items()}
    return report, texts


def test_faults_and_repairs_by_hand(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            # a gap, a repeated turn, a blank one, and roles that need changing
            (2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "user", "Two."), (2, 5, "user", " \t\n"),
            # cut off: deleting the pair is cheaper than keeping half a sentence
            (3, 0, "user", "Why?"), (3, 1, "assistant", "Because"),
            # null role, text and number
            (4, None, None, "Who?"), (4, 0, "assistant", "Me. \n"), (4, 1, "user", None),
            (None, 7, "user", "Lost?"), (None, 8, "assistant", "Found.")]
    report, texts = repaired(spark, [(*r, "clash") for r in rows])
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 3, 5, "KDRD"), 3: (0, 0, 0, 1, 0, 4, "DD"),
        4: (0, 1, 0, 0, 1, 3, "RKD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert texts == {
        1: ["system:Be brief.", "user:Hi!", "assistant:Hello."], 2: ["user:One?", "assistant:Two."],
        4: ["user:Who?", "assistant:Me. \n"], None: ["user:Lost?", "assistant:Found."]}


@pytest.mark.parametrize("block", [3, 4096])
def test_a_long_conversation_in_blocks(spark, block):
    dice = random.Random(block)
    rows = [(1, k, dice.choice(["user", "assistant", "system", "tool"]),
             dice.choice([f"Text {k}.", f"Text {k}", "Again.", ""]), "") for k in range(300)]
    codes, seen = "", set()
    for _, _, role, text, _ in rows:
        initial = role[0] if role[0] in "sua" else "o"
        codes += "-" if not text else "=" if (role, text) in seen else initial if text[-1] == "." else initial.upper()
        seen.add((role, text))
    report, _ = repaired(spark, rows, block=block)
    assert report[1][-2:] == cheapest(codes)


def test_no_turns(spark):
    assert repaired(spark, []) == ({}, {})
