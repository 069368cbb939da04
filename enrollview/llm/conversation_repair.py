"""Repair of conversation structure: the cheapest edits that make the roles alternate.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The cheapest edits follow from costs computed
backwards: what it takes to finish from each state of that pattern. A step
depends only on the turn and on the differences between these costs, so
conversations are cut into chunks that start from guessed costs, all at once.
Passes then hand each chunk the costs of the next one and run it again, until
they differ from those it had by no more than a constant. Reading forwards, the
costs tell at each turn which edits stay cheapest; the least letter is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from enrollview.session import stored

#: Most turns of a chunk.
CHUNK_TURNS = 256
WHITE_SPACE = " \t\n\v\f\r"
#: A turn's code is 4 times its fault plus its role's initial, or 3 for another one.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
INITIALS = "sua"
#: States: nothing yet, after the system turn, after a user turn, after a pair.
EMPTY, SYSTEM, USER, PAIR = range(4)
KEPT_AS = ({EMPTY: SYSTEM}, {EMPTY: USER, SYSTEM: USER, PAIR: USER}, {USER: PAIR}, {})
#: The state after a turn that is added or gets the role that the pattern asks for.
FITTING = (USER, USER, PAIR, USER)
FITTING_ROLE = {USER: "user", PAIR: "assistant"}
ADD, DELETE, REROLE, OPEN_END = 2, 3, 2, 1
#: Costs from each state at the end of a conversation.
AT_END = (0, 2 * ADD, ADD, 0)


@cache
def _step(after: tuple[int, ...], code: int) -> tuple[tuple[int, ...], tuple[tuple[str, int, int], ...]]:
    """Costs before a turn, less their minimum, and from each state the letters of its edits, their cost and the next state."""
    fault, initial = divmod(code, 4)
    open_end = OPEN_END if fault == TRUNCATED else 0
    edits = []
    for state in range(4):
        ways = [(DELETE + after[state], "D", DELETE, state)]
        if fault < DUPLICATE:
            ways.append((REROLE + open_end + after[FITTING[state]], "R", REROLE + open_end, FITTING[state]))
            if state in KEPT_AS[initial]:
                ways.append((open_end + after[KEPT_AS[initial][state]], "K", open_end, KEPT_AS[initial][state]))
        edits.append(min(ways))
    # Turns may be added before this one; more than two lead back to the same state.
    for _ in range(2):
        added = [(ADD + edits[FITTING[s]][0], "I" + edits[FITTING[s]][1], ADD + edits[FITTING[s]][2], edits[FITTING[s]][3]) for s in range(4)]
        edits = [min(pair) for pair in zip(edits, added)]
    least = min(e[0] for e in edits)
    return tuple(e[0] - least for e in edits), tuple(e[1:] for e in edits)


def _costs_before(codes: bytes, after: tuple[int, ...]) -> tuple[int, ...]:
    for code in reversed(codes):
        after = _step(after, code)[0]
    return after


@F.arrow_udf(ArrayType(IntegerType()))
def _run_chunk(codes: pa.Array, after: pa.Array) -> pa.Array:
    runs = zip(codes.to_pylist(), after.to_pylist())
    return pa.array([None if c is None else _costs_before(c, tuple(a)) for c, a in runs], pa.list_(pa.int32()))


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, with their code and whether an equal one comes earlier in the conversation."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.withColumns({"role_key": F.xxhash64("role", "text"), "text_key": F.xxhash64("text", "role")})
    equal = ["conv_id", "role_key", "text_key"]
    # No turn number is the smallest; structs compare it that way.
    repeats = turns.groupBy(*equal).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(said == "", BLANK).when(F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)), DUPLICATE)
    fault = fault.when(F.right(said, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.left("role", F.lit(1))
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    coded = turns.join(stored(repeats, "repeated-turns"), equal, "left").withColumn("code", (4 * fault + number).cast("int"))
    order = ["conv_id", "turn", "role", "text"]
    return coded.select(*order, "code", "role_key").repartitionByRange(*order).sortWithinPartitions(*order)


def _chunks_of(chunk_turns: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per chunk; a chunk ends with its conversation, its batch, or when it is full."""
        number, last = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            if not len(batch):
                continue
            ids, turns, keys = (batch[c].to_numpy(zero_copy_only=False) for c in ("conv_id", "filled_turn", "role_key"))
            codes = batch["code"].to_numpy().astype(np.uint8)
            # Equal turns with one turn number stand side by side; all but the first are duplicates.
            known = np.stack([ids, turns, keys])
            again = (known == np.column_stack([known[:, :1] + 1 if last is None else last, known[:, :-1]])).all(0) & (codes < 4 * DUPLICATE)
            codes[again], last = 4 * DUPLICATE + codes[again] % 4, known[:, -1:]
            new = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
            of_conversation = np.arange(len(ids)) - np.repeat(new, np.diff(new, append=len(ids)))
            bounds = np.append(np.flatnonzero(of_conversation % chunk_turns == 0), len(ids))
            offsets = pa.array(bounds, pa.int32())
            columns = [
                batch["conv_id"].take(pa.array(bounds[:-1])),
                pa.array(number + np.arange(len(bounds) - 1)),
                pa.array([codes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                *(pa.ListArray.from_arrays(offsets, batch[c]) for c in ("turn", "role", "text")),
            ]
            number += len(bounds) - 1
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "chunk", "codes", "turns", "roles", "texts"])

    return cut


def _stitched(chunks: DataFrame) -> DataFrame:
    """(chunk, after): the costs that follow each chunk, up to a constant; chunks in which every turn must go are left out."""
    guess = F.array(*[F.lit(c) for c in AT_END])
    following = F.lead("chunk").over(Window.partitionBy("conv_id").orderBy("chunk")).alias("next")
    any_kept = F.regexp_like(F.hex("codes"), F.lit("^(..)*0[0-7]"))
    runs = chunks.select("conv_id", "chunk", "codes").filter(any_kept).select("chunk", "codes", following)
    runs = stored(runs.select("*", guess.alias("after"), _run_chunk("codes", guess).alias("before")), "chunk-costs")
    while True:
        wanted = runs.select(F.col("chunk").alias("next"), F.col("before").alias("wanted"))
        handed = runs.join(wanted, "next", "left").withColumn("wanted", F.coalesce("wanted", guess))
        changed = F.col("after") != F.col("wanted")
        if handed.filter(changed).isEmpty():
            return runs.select("chunk", "after")
        rerun = F.coalesce(_run_chunk(F.when(changed, F.col("codes")), F.col("wanted")), "before")
        runs = stored(handed.select("chunk", "codes", "next", F.col("wanted").alias("after"), rerun.alias("before")), "chunk-costs")


def _edited(codes: bytes, after: tuple[int, ...], state: int) -> tuple[list[tuple[str, int, int]], int]:
    """For each turn of a chunk its edits, their cost and the state before them; and the state at the end."""
    steps = []
    for code in reversed(codes):
        after, edits = _step(after, code)
        steps.append(edits)
    path = []
    for edits in reversed(steps):
        letters, cost, following = edits[state]
        path.append((letters, cost, state))
        state = following
    return path, state


def _lines(path: list[tuple[str, int, int]], roles: list[str], texts: list[str]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each edit in order."""
    for (letters, _, state), role, text in zip(path, roles, texts):
        for letter in letters:
            if letter in "DK":
                yield letter, role, text
            else:
                state = FITTING[state]
                yield letter, FITTING_ROLE[state], "" if letter == "I" else text


def _closing(state: int) -> Iterator[tuple[str, str, str]]:
    """Turns to add at the end of a conversation."""
    while AT_END[state]:
        state = FITTING[state]
        yield "I", FITTING_ROLE[state], ""


class _Summary:
    """What is known of a conversation after some of its chunks."""

    def __init__(self, conv_id):
        self.conv_id, self.state, self.cost, self.audit, self.digest, self.any_line = conv_id, EMPTY, 0, [], hashlib.sha256(), False
        self.faults, self.illegal, self.initial = np.zeros(4, np.int64), 0, None
        self.first_turn = self.last_turn = None
        self.n_turns = 0

    def add_lines(self, lines: Iterator[tuple[str, str, str]]) -> None:
        lines = list(lines)
        self.audit.append("".join(edit for edit, _, _ in lines))
        kept = "\n".join(f"{role}:{text}" for edit, role, text in lines if edit != "D")
        if any(edit != "D" for edit, _, _ in lines):
            self.digest.update((("\n" if self.any_line else "") + kept).encode())
            self.any_line = True

    def add_chunk(self, codes: bytes, turns: list[int | None], path: list[tuple[str, int, int]]) -> None:
        self.cost += sum(cost for _, cost, _ in path)
        kinds = np.frombuffer(codes, np.uint8)
        self.faults += np.bincount(kinds // 4, minlength=4)
        initials = ([] if self.initial is None else [self.initial]) + (kinds % 4).tolist()
        self.illegal += sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(initials[:-1], initials[1:]))
        self.initial = initials[-1]
        for turn in turns:
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.n_turns = turn, self.n_turns + 1

    def row(self) -> tuple:
        closing = list(_closing(self.state))
        self.add_lines(closing)
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        faults = [int(self.faults[f]) for f in (BLANK, DUPLICATE, TRUNCATED)]
        return self.conv_id, gaps, *faults, self.illegal, self.cost + ADD * len(closing), "".join(self.audit), self.digest.hexdigest()


SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
REPAIRED = "conv_id long, place long, edit string, role string, text string"


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, summary = [c.split()[0] for c in SUMMARY.split(", ")], None
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        done = []
        for conv_id, codes, turns, roles, texts, after in zip(*(batch[c].to_pylist() for c in ("conv_id", "codes", "turns", "roles", "texts", "after"))):
            if summary is None or summary.conv_id != conv_id:
                done += [] if summary is None else [summary.row()]
                summary = _Summary(conv_id)
            path, state = _edited(codes, tuple(after), summary.state)
            summary.add_lines(_lines(path, roles, texts))
            summary.add_chunk(codes, turns, path)
            summary.state = state
        if done:
            yield table(done)
    if summary is not None:
        yield table([summary.row()])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, state, place = None, EMPTY, 0

    def table(lines: list[tuple[str, str, str]]) -> pa.RecordBatch:
        edits, roles, texts = zip(*lines)
        columns = [pa.array([conversation] * len(lines), pa.int64()), pa.array(range(place, place + len(lines)), pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.string()) for c in (edits, roles, texts))], ["conv_id", "place", "edit", "role", "text"])

    for batch in batches:
        for conv_id, codes, roles, texts, after in zip(*(batch[c].to_pylist() for c in ("conv_id", "codes", "roles", "texts", "after"))):
            if conv_id != conversation:
                if lines := list(_closing(state)):
                    yield table(lines)
                conversation, state, place = conv_id, EMPTY, 0
            path, state = _edited(codes, tuple(after), state)
            lines = list(_lines(path, roles, texts))
            yield table(lines)
            place += len(lines)
    if lines := list(_closing(state)):
        yield table(lines)


def _chunks_in_order(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """All chunks with the costs that follow them, each conversation in one partition and in order."""
    in_order = _sorted_turns(turns.filter("conv_id IS NOT NULL")).withColumn("filled_turn", F.coalesce("turn", F.lit(-(1 << 63))))
    columns = "conv_id long, chunk long, codes binary, turns array<long>, roles array<string>, texts array<string>"
    chunks = stored(in_order.mapInArrow(_chunks_of(chunk_turns), columns), "conversation-chunks")
    after: Column = F.coalesce("after", F.array(*[F.lit(c) for c in AT_END])).alias("after")
    known = chunks.join(_stitched(chunks), "chunk", "left").select(*chunks.columns, after)
    return known.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")


def repaired_turns(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Every edit in order: conv_id, place (from 0), edit, role, text.

    Edits are K (turn kept), R (kept under the role user or assistant), D (turn
    deleted, shown as it was) and I (empty turn inserted). The rows without D are
    the repaired conversation. See :func:`audited_conversations` for the rules.
    """
    return _chunks_in_order(turns, chunk_turns).mapInArrow(_repair, REPAIRED)


def audited_conversations(turns: DataFrame, conversations: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Faults, cheapest repair and its digest for each conv_id of ``conversations``.

    ``turns`` has conv_id, turn, role and text, and is read by turn (null first),
    then role and text. A null role or text is one space. The first fault of a
    turn counts: ``blank`` (white space only), ``duplicate`` (same role and text
    earlier in the conversation), ``truncated`` (doesn't end in . ! or ?).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't
    follow each other.

    Keeping a turn costs 0, a new role 2, an inserted turn 2, a deletion 3; a
    truncated turn that stays adds 1; blank and duplicate turns must go. ``audit``
    has the letters of the cheapest edits (K, R, I, D; of equally cheap ones the
    least text) and ``repaired_sha256`` is the SHA-256 of the repaired turns as
    ``role:text``, joined by newlines.

    A conversation without turns has zeros, an empty audit and the digest of an
    empty text. Turns without conv_id are ignored, repeated turns are duplicates,
    and other columns are not used. A conversation is hashed by one task, which
    reads it chunk by chunk.
    """
    found = _chunks_in_order(turns, chunk_turns).mapInArrow(_summarise, SUMMARY)
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return ids.join(found, "conv_id", "left").select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), empty)
