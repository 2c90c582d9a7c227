"""Repairing the structure of chat conversations at the least cost.

A conversation is well formed if its turns' roles are an optional system turn and
then user and assistant in turn, none of them blank, repeated or cut off.  The
repair keeps, re-roles, deletes and inserts turns; its audit has one letter for
each edit.

For each state of that pattern a dynamic program keeps the cheapest audit so far.
Audits are linked nodes that share their beginnings; each node knows its ancestors
1, 2, 4, ... steps back and a rolling hash of its string.  Of equally cheap audits
the first in ASCII order wins: their longest common beginning is found by
comparing ancestors' hashes, and equal hashes of different nodes are verified.

Conversations of any length are cut into blocks.  A block is solved for every
state it may begin in, and a second program of the same kind chooses one audit per
block, so that one huge conversation is shared out among tasks.  All of this runs
on short rows; texts are read again only for the turns that stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.settle import settle

WHITE = " \t\n\x0b\x0c\r"
# Turns solved together; longer conversations are cut.
BLOCK = 4096
# Conversations up to this length are looked up among those already solved.
SHORT = 40
RE_ROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# States: nothing yet, after the system turn, after a user's, after an assistant's.
STATES = (0, 1, 2, 3)
NEXT = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
# Turns to insert at the end to complete the pattern.
MISSING = {0: 0, 1: 2, 2: 1, 3: 0}
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
BLANK, COPY = "-", "="


class Trails:
    """Strings of numbers as linked nodes; node 0 is the empty string."""

    def __init__(self, modulus: int = (1 << 61) - 1):
        self.modulus = modulus
        self.letters = [0]
        self.hashes, self.depths = [0], [0]
        self.back: list[list[int]] = [[]]  # the nodes 1, 2, 4, ... letters shorter

    def extend(self, node: int, letter: int) -> int:
        """The string of ``node`` with one more letter."""
        back = [node]
        while len(further := self.back[back[-1]]) >= len(back):
            back.append(further[len(back) - 1])
        self.back.append(back)
        self.letters.append(letter)
        self.hashes.append((self.hashes[node] * 1_000_003 + letter + 1) % self.modulus)
        self.depths.append(self.depths[node] + 1)
        return len(self.letters) - 1

    def before(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        depth = min(self.depths[a], self.depths[b])
        differ = self._first_difference(self._up(a, self.depths[a] - depth), self._up(b, self.depths[b] - depth))
        return differ[0] < differ[1] if differ else self.depths[a] < self.depths[b]

    def _up(self, node: int, steps: int) -> int:
        while steps:
            jump = steps.bit_length() - 1
            node, steps = self.back[node][jump], steps - (1 << jump)
        return node

    def _first_difference(self, a: int, b: int) -> tuple[int, int] | None:
        """The first letters in which two strings of equal length differ."""
        found = None
        if self.hashes[a] != self.hashes[b]:
            for jump in reversed(range(len(self.back[a]))):
                if jump < len(self.back[a]):
                    up_a, up_b = self.back[a][jump], self.back[b][jump]
                    if self.hashes[up_a] != self.hashes[up_b]:
                        a, b = up_a, up_b
            found = self.letters[a], self.letters[b]
            a, b = self.back[a][0], self.back[b][0]
        while a != b:  # equal hashes, which may be a collision
            if self.letters[a] != self.letters[b]:
                found = self.letters[a], self.letters[b]
            a, b = self.back[a][0], self.back[b][0]
        return found

    def string(self, node: int) -> list[int]:
        out = []
        while node:
            out.append(self.letters[node])
            node = self.back[node][0]
        return out[::-1]


Best = dict[int, tuple[int, int]]  # state: cost, node


def _offer(trails: Trails, best: Best, state: int, cost: int, node: int, letter: int) -> bool:
    """Take a string into ``best`` if it is the cheapest, or the first of the cheapest."""
    known = best.get(state)
    if known and known[0] < cost:
        return False
    new = trails.extend(node, letter)
    if known and known[0] == cost and not trails.before(new, known[1]):
        return False
    best[state] = cost, new
    return True


def _moves(code: str, state: int) -> list[tuple[str, int, int]]:
    """Edits (letter, next state, cost) of a turn: its role's initial, in capitals if
    the text is cut off, or a mark if the turn must go."""
    moves = [("D", state, DELETE)]
    if code not in (BLANK, COPY):
        more = CUT_OFF if code.isupper() else 0
        role, after = NEXT[state]
        if code.lower() == role:
            moves.append(("K", after, more))
        elif state == 0 and code.lower() == "s":
            moves.append(("K", 1, more))
        moves.append(("R", after, RE_ROLE + more))
    return moves


MOVES = {(code, state): _moves(code, state) for code in "suaoSUAO" + BLANK + COPY for state in STATES}


def solve(codes: str, start: int, trails: Trails | None = None) -> tuple[Trails, Best]:
    """The cheapest audit of some turns from one state to each other.  Inserted turns
    stand before the turn they precede, so the end has none."""
    trails = trails or Trails()
    best: Best = {start: (0, 0)}
    for code in codes:
        changed = True
        while changed:
            changed = False
            for state, (cost, node) in list(best.items()):
                changed |= _offer(trails, best, NEXT[state][1], cost + INSERT, node, ord("I"))
        after: Best = {}
        for state, (cost, node) in best.items():
            for letter, then, price in MOVES[code, state]:
                _offer(trails, after, then, cost + price, node, ord(letter))
        best = after
    return trails, best


def complete(trails: Trails, best: Best) -> tuple[int, int, int]:
    """The cheapest string once the pattern is completed: its cost, its node, and how
    many turns were inserted at the end."""
    whole: Best = {}
    for state, (cost, node) in best.items():
        cost += INSERT * MISSING[state]
        if not whole or cost < whole[0][0] or cost == whole[0][0] and trails.before(node, whole[0][1]):
            whole[0] = cost, node
            missing = MISSING[state]
    return *whole[0], missing


def repair_codes(codes: str) -> tuple[int, str]:
    """Cost and audit of a whole conversation."""
    trails, best = solve(codes, 0)
    cost, node, missing = complete(trails, best)
    return cost, bytes(trails.string(node)).decode() + "I" * missing


_solved = lru_cache(maxsize=100_000)(repair_codes)


def _crossings(codes: str) -> list[tuple[int, int, int, str]]:
    """All ways through a block: start, end, cost and audit, in the audits' order."""
    ways = []
    for start in STATES:
        trails, best = solve(codes, start)
        ways += [(start, end, cost, bytes(trails.string(node)).decode()) for end, (cost, node) in best.items()]
    return sorted(ways, key=lambda way: (way[3], way))


BLOCKS = ("id string, block long, codes string, prints array<binary>, starts array<int>, ends array<int>, "
          "costs array<long>, audits array<string>, illegal long, first string, last string, cut boolean")


def _blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Solve the conversations of sorted turns.  Those that the task's edges or the
    block size may have cut are solved for every start."""
    number = TaskContext.get().partitionId() << 32
    nothing = object()
    id, codes, initials, prints, cut = nothing, "", "", [], True
    out: list[tuple] = []

    def close(cut: bool) -> None:
        nonlocal number
        ways = _crossings(codes) if cut else [(0, 3, *(
            _solved if len(codes) <= SHORT else repair_codes)(codes))]
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        out.append((id, number, codes, prints, *map(list, zip(*ways)), illegal, initials[0], initials[-1], cut))
        number += 1

    for batch in batches:
        new = pd.factorize(batch.id, use_na_sentinel=False)[0]
        starts = [0, *[k for k in range(1, len(new)) if new[k] != new[k - 1]], len(new)]
        all_codes, all_initials = "".join(batch.code), "".join(batch.initial)
        ids, all_prints = batch.id.tolist(), batch.print.tolist()
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if id is nothing or ids[start] != id:
                if codes:
                    close(cut)
                cut = id is nothing
                id, codes, initials, prints = ids[start], "", "", []
            while start < end:
                if len(codes) == size:
                    close(True)
                    codes, initials, prints, cut = "", "", [], True
                stop = min(end, start + size - len(codes))
                codes, initials = codes + all_codes[start:stop], initials + all_initials[start:stop]
                prints = prints + all_prints[start:stop]
                start = stop
        yield pd.DataFrame(out, columns=[c.split()[0] for c in BLOCKS.split(", ")])
        out.clear()
    if codes:
        close(True)
        yield pd.DataFrame(out, columns=[c.split()[0] for c in BLOCKS.split(", ")])


def _chain(blocks: pd.DataFrame) -> pd.DataFrame:
    """Choose a way through each block of one conversation."""
    blocks = blocks.sort_values("block")
    trails, best = Trails(), {0: (0, 0)}
    for starts, ends, costs in zip(blocks.starts, blocks.ends, blocks.costs):
        after: Best = {}
        for way, (start, end, price) in enumerate(zip(starts, ends, costs)):
            if start in best:
                cost, node = best[start]
                _offer(trails, after, int(end), cost + int(price), node, way)
        best = after
    _, node, missing = complete(trails, best)
    edges = (blocks["last"].shift(fill_value="") + blocks["first"]).tolist()
    return pd.DataFrame({
        "block": blocks.block, "way": trails.string(node),
        "missing": [0] * (len(blocks) - 1) + [missing],
        "edge": [0] + [int(e not in LEGAL) for e in edges[1:]]})


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that each audit leaves: which text, and a role where it is new."""
    for batch in batches:
        out = []
        for id, block, codes, prints, state, audit in zip(*(batch[c] for c in batch.columns)):
            turn = 0
            for at, edit in enumerate(audit):
                if edit == "K" and codes[turn] in "sS":
                    state = 1
                    out.append((id, block, at, prints[turn], None))
                elif edit != "D":
                    role, state = NEXT[state]
                    out.append((id, block, at, None if edit == "I" else prints[turn],
                                None if edit == "K" else ROLES[role]))
                turn += edit != "I"
        yield pd.DataFrame(out, columns=["id", "block", "at", "print", "role"])


@dataclass
class Repair:
    """What was wrong with conversations, and their turns once repaired."""

    report: DataFrame
    turns: DataFrame


def _described(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn with a digest of its conversation, role and text."""
    rows = turns.select(F.col(id).cast("string").alias("id"), F.col(turn).alias("turn"), *[
        F.coalesce(F.nullif(F.col(c), F.lit("")) if c == role else F.col(c), F.lit(" ")).alias(name)
        for c, name in ((role, "role"), (text, "text"))])

    def sized(value: Column) -> Column:
        return F.concat(F.length(value).cast("string"), F.lit(":"), value)

    body = F.rtrim("text", F.lit(WHITE))
    return rows.select("*", F.unhex(F.md5(F.concat(
        F.coalesce(sized(F.col("id")), F.lit("-")), sized(F.col("role")), "text"))).alias("print"),
        (body == "").alias("blank"),
        (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))


def repair(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text", block: int = BLOCK) -> Repair:
    """Repair all conversations in the table ``turns``.

    Turns are taken by number, those without one first, equal numbers as stored.
    A null role or text counts as one space.  A turn has at most one fault, the
    first of: ``blank`` (white space only), ``duplicate`` (role and text came
    earlier in the conversation), ``truncated`` (the last character but white space
    is none of ``.!?``).  Blank and repeated turns must be deleted.

    ``report`` has a row for each conversation: ``gaps`` (turn numbers missing
    between the lowest and the highest), the three faults counted, ``illegal``
    (neighbours whose roles may not follow each other), the repair's ``cost``, and
    its ``audit`` of K(eep), R(e-role), D(elete) and I(nsert).  ``turns`` has the
    repaired turns with their order ``place``.  Rows with a null id are one
    conversation; an empty table gives empty results.
    """
    texts = _described(turns, id, turn, role, text)
    short = settle(texts.select(
        "id", "turn", F.monotonically_increasing_id().alias("row"), "print",
        F.substring("role", 1, 1).alias("initial"), "blank", "cut_off"), "turns")
    place = F.struct("turn", "row")
    copied = short.where("not blank").groupBy("print").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = (F.when(F.col("blank"), BLANK).when(F.col("row") != F.col("first.row"), COPY)
            .when(F.col("cut_off"), F.upper(known)).otherwise(known))
    coded = short.join(copied, "print", "left").select("id", "turn", "row", "print", "initial", code.alias("code"))
    order = ["id", "turn", "row"]
    blocks = settle(coded.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "id", "print", "initial", "code").mapInPandas(lambda b: _blocks(b, block), BLOCKS), "blocks")
    chained = blocks.where("cut").select("id", "block", "starts", "ends", "costs", "first", "last").groupBy(
        "id").applyInPandas(_chain, "block long, way int, missing int, edge int")
    way = F.coalesce("way", F.lit(0))
    chosen = settle(blocks.join(chained, "block", "left").select(
        "id", "block", "codes", "prints", F.get("starts", way).alias("start"),
        F.concat(F.get("audits", way), F.repeat(F.lit("I"), F.coalesce("missing", F.lit(0)))).alias("audit"),
        (F.get("costs", way) + INSERT * F.coalesce("missing", F.lit(0))).alias("cost"),
        (F.col("illegal") + F.coalesce("edge", F.lit(0))).alias("illegal")), "audits")
    back = F.col("id").cast(turns.schema[id].dataType).alias(id)
    return Repair(_report(short, chosen).withColumn("id", back).withColumnRenamed("id", id),
                  _repaired(texts, chosen).select(back, "place", "role", "text"))


def _report(short: DataFrame, chosen: DataFrame) -> DataFrame:
    def count(pattern: str) -> Column:
        return F.sum(F.length(F.regexp_replace("codes", f"[^{pattern}]", ""))).alias

    numbers = short.groupBy("id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    found = chosen.groupBy("id").agg(
        count(BLANK)("blank"), count(COPY)("duplicate"), count("A-Z")("truncated"),
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("block", "audit"))).alias("audits"))
    return numbers.withColumnRenamed("id", "_id").join(found, F.col("_id").eqNullSafe(F.col("id"))).select(
        "id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("audits.audit", "").alias("audit"))


def _repaired(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    edits = chosen.select("id", "block", "codes", "prints", "start", "audit").mapInPandas(
        _edits, "id string, block long, at int, print binary, role string")
    place = F.struct("block", "at").alias("place")
    first = texts.where("not blank").select("print", F.col("role").alias("old"), "text").dropDuplicates(["print"])
    kept = edits.where("print is not null").join(first, "print").select(
        "id", place, F.coalesce("role", "old").alias("role"), "text")
    return kept.unionAll(edits.where("print is null").select("id", place, "role", F.lit("").alias("text")))


def digests(turns: DataFrame, id: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation of repaired turns, written as lines ``role:text``.

    A task reads a conversation's turns one after the other and keeps only the
    digest's state, so memory doesn't grow with a conversation's length.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = object()
        last, digest = nothing, None
        for batch in batches:
            done = []
            for key, role, text in zip(batch.id, batch.role, batch.text):
                if last is nothing or key != last:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["id", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(last, digest.hexdigest())], columns=["id", "repaired_sha256"])

    rows = turns.withColumn("id", F.col(id).cast("string")).repartition("id").sortWithinPartitions("id", "place")
    return rows.select("id", "role", "text").mapInPandas(hashed, "id string, repaired_sha256 string").select(
        F.col("id").cast(turns.schema[id].dataType).alias(id), "repaired_sha256")
