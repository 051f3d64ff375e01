"""Repairing the turns of conversations at the least cost.

A conversation should be an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted. The
cheapest edits come from a Viterbi search over what the last kept turn was.

Conversations are cut into segments that are searched in parallel. A segment can't
know the costs of what follows it, so it starts from a guess. Such costs soon depend
on the segment's own turns only, up to a constant that doesn't change any decision.
Fix-up passes hand each segment the costs that the next one found, until none
changes by more than a constant. The edits then follow from the costs in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pagemetrics.session import job_dir, ship_code

SEGMENT_TURNS, SEGMENT_CHARS = 20_000, 8_000_000
BLANK, DUPLICATE, TRUNCATED = 4, 8, 16  # marks of a turn, beside the place of its role in ROLES
ROLES = "sua"  # initials that can be kept; any other role is 3
LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

# What the last turn was: nothing yet, system, user, assistant. A conversation may end
# after nothing and after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
KEEPS = {(NOTHING, 0): SYSTEM, (NOTHING, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
NEXT = (USER, USER, ASSISTANT, USER)  # after a new or renamed turn
NAMES = {USER: "user", ASSISTANT: "assistant"}
INSERT, RENAME, DELETE, UNFINISHED = 3, 3, 4, 3
AT_END = (0, 2 * INSERT, INSERT, 0)


def cache(work: Callable) -> Callable:
    """Keep every result. A plain function, unlike that of functools, can be sent to
    workers that don't have this package."""
    known: dict = {}

    @wraps(work)
    def get(*given):
        if given not in known:
            known[given] = work(*given)
        return known[given]

    return get


def mark_of(role: str, text: str) -> int:
    last = LAST_CHARACTER.search(text)
    fault = BLANK if last is None else 0 if last[0] in ".!?" else TRUNCATED
    return (ROLES.find(role[:1]) if role[:1] in tuple(ROLES) else len(ROLES)) | fault


def copied(mark: int) -> int:
    """The mark of a turn that was there before; a blank one is only blank."""
    return mark if mark & BLANK else mark & 3 | DUPLICATE


@cache
def choices(mark: int, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn as (initial, cost, next state)."""
    found = [("D", DELETE, state)]
    if not mark & (BLANK | DUPLICATE):
        extra = UNFINISHED if mark & TRUNCATED else 0
        found.append(("R", RENAME + extra, NEXT[state]))
        if (state, mark & 3) in KEEPS:
            found.append(("K", extra, KEEPS[state, mark & 3]))
    return found


@cache
def costs_before(mark: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least costs from before a turn to the end for each state, from those after it."""
    costs = [min(cost + after[to] for _, cost, to in choices(mark, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def edit(mark: int, after: tuple[int, ...], state: int) -> tuple[str, int, int]:
    """The cheapest edits up to a turn, the first in ASCII order of several: their
    initials, cost and the state that they lead to."""
    costs, letters, spent = costs_before(mark, after), "", 0
    while True:
        options = [(letter, cost, to) for letter, cost, to in choices(mark, state) if cost + after[to] == costs[state]]
        if INSERT + costs[NEXT[state]] == costs[state]:
            options.append(("I", INSERT, NEXT[state]))
        letter, cost, state = min(options)
        letters, spent = letters + letter, spent + cost
        if letter != "I":
            return letters, spent, state


def search(marks: bytes, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs after each turn and, at the front, before the first, less a constant each."""
    found = [after]
    for mark in reversed(marks):
        costs = costs_before(mark, found[-1])
        low = min(costs)
        found.append(tuple(c - low for c in costs) if low else costs)
    return found[::-1]


def follow(marks: bytes, after: tuple[int, ...], state: int) -> tuple[list[str], int, int]:
    """The initials of the edits at each turn, their cost and the state at the end."""
    letters, total = [], 0
    for mark, costs in zip(marks, search(marks, after)[1:]):
        step, cost, state = edit(mark, costs, state)
        letters.append(step)
        total += cost
    return letters, total, state


def _each(df: DataFrame, schema: str, work: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """Run ``work`` over the rows of each partition as dictionaries, a few at a time."""
    ship_code()
    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 500) for row in batch.slice(at, 500).to_pylist())
        held, size = [], 0
        for row in work(rows):
            held.append(row)
            size += len(row.get("texts") or ()) + 1
            if size > SEGMENT_TURNS // 4:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, arrow)

    return df.mapInArrow(run, schema)


def cut_into_segments(turns: DataFrame, id_type: str) -> DataFrame:
    """Ordered turns, packed into one row per segment of a conversation.

    Rows are dealt out by ranges of their order, so a long conversation is spread
    over many tasks. ``open`` tells whether more of the conversation may be in
    another segment; only then are digests of its turns kept, to find copies.
    """

    def pack(rows: Iterator[dict]) -> Iterator[dict]:
        part, number, now, chars = TaskContext.get().partitionId(), 0, None, 0

        def close(is_open: bool) -> dict:
            seen = {"digests": list(now["seen"]), "at": list(now["seen"].values())} if is_open else {}
            return now | seen | {"marks": bytes(now["marks"]), "open": is_open}

        for row in rows:
            same = now is not None and row["id"] == now["id"]
            full = same and (len(now["marks"]) >= SEGMENT_TURNS or chars > SEGMENT_CHARS)
            if now is None or not same or full:
                if now is not None:
                    yield close(full or now["continued"])
                    number += 1
                now = {"id": row["id"], "part": part, "number": number, "continued": now is None or full}
                now |= {"marks": bytearray(), "roles": [], "texts": [], "seen": {}, "first": None, "last": None, "distinct": 0}
                chars = 0
            role, text, turn = row["role"], row["text"], row["turn"]
            digest = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
            mark = mark_of(role, text)
            if digest in now["seen"]:
                mark = copied(mark)
            now["seen"].setdefault(digest, len(now["marks"]))
            now["marks"].append(mark)
            now["roles"].append(role)
            now["texts"].append(text)
            chars += len(text)
            if turn is not None and turn != now["last"]:
                now["distinct"] += 1
                now["first"], now["last"] = turn if now["first"] is None else now["first"], turn
        if now is not None:
            yield close(True)

    order = ["id", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), "copy"]
    rows = turns.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
    schema = (
        f"id {id_type}, part int, number int, marks binary, roles array<string>, texts array<string>, "
        "first long, last long, distinct long, open boolean, digests array<binary>, at array<int>"
    )
    return _each(rows, schema, pack)


def open_segments(segments: DataFrame) -> DataFrame:
    """``part``, ``number``, ``marks`` (copies of turns in earlier segments included), the
    costs ``after`` and the ``state`` before each segment of conversations that may
    have several."""
    spark = segments.sparkSession
    key, place = ["part", "number"], F.struct("part", "number")
    several = segments.where("open").select("id", *key, "marks", "digests", "at")
    seen = several.select("id", *key, F.explode(F.arrays_zip("digests", "at")).alias("turn")).select("id", "turn.digests", F.struct("part", "number", "turn.at").alias("place"))
    copies = seen.groupBy("id", "digests").agg(F.sort_array(F.collect_list("place")).alias("places")).where(F.size("places") > 1)
    copies = copies.select(F.explode(F.slice("places", F.lit(2), F.size("places") - 1)).alias("p")).groupBy("p.part", "p.number").agg(F.collect_list("p.at").alias("copies"))

    def with_copies(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            marks = bytearray(row["marks"])
            for at in row["copies"] or ():
                marks[at] = copied(marks[at])
            yield row | {"marks": bytes(marks)}

    id_type = segments.schema["id"].dataType.simpleString()
    marked = _each(several.drop("digests", "at").join(copies, key, "left"), f"id {id_type}, part int, number int, marks binary", with_copies)
    # One short row per segment, so a conversation's segments can be put in order together.
    following = F.lead(place).over(Window.partitionBy("id").orderBy(*key))
    marked = marked.withColumn("next", following).checkpoint()

    def costs(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield row | {"before": list(search(row["marks"], tuple(row["after"]))[0]) if row["changed"] else row["before"]}

    guess = F.when(F.col("next").isNull(), F.lit(list(AT_END))).otherwise(F.lit([0, 0, 0, 0]))
    state = marked.select(*key, guess.alias("after"), F.lit(None).cast("array<int>").alias("before"), F.lit(True).alias("changed"))
    while True:
        run = _each(marked.join(state, key), "part int, number int, next struct<part:int,number:int>, after array<int>, before array<int>", costs).checkpoint()
        found = run.select(place.alias("next"), F.col("before").alias("found"))
        after = F.coalesce("found", "after")
        state = run.join(found, "next", "left").select(*key, after.alias("after"), "before", (after != F.col("after")).alias("changed")).checkpoint()
        if state.where("changed").isEmpty():
            break

    def ends(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield row | {"ends": [follow(row["marks"], tuple(row["after"]), s)[2] for s in range(4)]}

    def states(rows: Iterator[dict]) -> Iterator[dict]:
        state = NOTHING
        for row in rows:
            yield row | {"state": state}
            state = NOTHING if row["next"] is None else row["ends"][state]

    kept = f"id {id_type}, part int, number int, marks binary, next struct<part:int,number:int>, after array<int>"
    traced = _each(marked.join(state.select(*key, "after"), key), f"{kept}, ends array<int>", ends)
    traced = traced.repartition("id").sortWithinPartitions("id", *key)
    return _each(traced, f"part int, number int, marks binary, after array<int>, state int, next struct<part:int,number:int>", states).checkpoint()


REPAIRED = (
    "part int, number int, last_segment boolean, marks binary, first long, last long, distinct long, "
    "edits string, cost long, roles array<string>, texts array<string>"
)


def repair(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired conversations as two tables of segments: those that are a whole
    conversation, and those of conversations that may have several.

    Turns are in the order of their number, nulls first, then role and text. Null
    roles and texts are empty, and a null id is one conversation. A turn is blank if
    it has no characters but ASCII white space, a duplicate if its role and text came
    before, and truncated if it doesn't end in ``. ! ?``; the first of these counts.
    Blank turns and duplicates are deleted. ``edits`` has the initials of Keep, Rename,
    Delete and Insert in order.
    """
    text, role = (F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in ((text_col, "text"), (role_col, "role")))
    turns = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{turn_col}`").cast("long").alias("turn"), role, text)
    id_type = turns.schema["id"].dataType.simpleString()
    path = job_dir(df.sparkSession, "conversation_segments")
    cut_into_segments(turns, id_type).write.parquet(path)
    segments = df.sparkSession.read.parquet(path)

    def apply(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            after, state = tuple(row.get("after") or AT_END), row.get("state") or NOTHING
            letters, cost, _ = follow(row["marks"], after, state)
            roles, texts = [], []

            def add(step: str, mark: int, role: str, text: str) -> None:
                nonlocal state
                for letter in step:
                    if letter == "D":
                        continue
                    state = KEEPS[state, mark & 3] if letter == "K" else NEXT[state]
                    roles.append(role if letter == "K" else NAMES[state])
                    texts.append("" if letter == "I" else text)

            for turn in zip(letters, row["marks"], row["roles"], row["texts"]):
                add(*turn)
            last = row.get("next") is None
            missing = "I" * (AT_END[state] // INSERT) if last else ""
            add(missing, 0, "", "")
            edits = {"edits": "".join(letters) + missing, "cost": cost + INSERT * len(missing), "roles": roles, "texts": texts}
            yield row | edits | {"last_segment": last}

    schema = f"id {id_type}, {REPAIRED}"
    shared = open_segments(segments)
    several = segments.where("open").drop("marks", "digests", "at").join(shared, ["part", "number"])
    return _each(segments.where("not open").drop("digests", "at"), schema, apply), _each(several, schema, apply)


def repaired_turns(whole: DataFrame, several: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``id``, ``place`` (which sorts them),
    ``role`` and ``text``."""
    turns = whole.unionAll(several).select("id", "part", "number", F.posexplode(F.arrays_zip("roles", "texts")).alias("position", "turn"))
    return turns.select("id", F.struct("part", "number", "position").alias("place"), F.col("turn.roles").alias("role"), F.col("turn.texts").alias("text"))


def repair_report(whole: DataFrame, several: DataFrame) -> DataFrame:
    """One row per conversation: ``id``, ``gaps`` (numbers missing between its first and
    last turn), how many turns are ``blank``, ``duplicate`` and ``truncated``, ``illegal``
    (neighbours other than system-user, user-assistant and assistant-user), the
    ``cost`` and ``audit`` of its edits, and the SHA-256 of the repaired ``role:text`` lines.

    A digest needs its text in order, so a task reads the segments of a
    conversation one after the other; it holds one at a time.
    """
    legal = {(0, 1), (1, 2), (2, 1)}

    def report(rows: Iterator[dict]) -> Iterator[dict]:
        now = None
        for row in rows:
            if now is None:
                counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "distinct"), 0)
                now, audit, digest, first, last, before, started = counts, [], hashlib.sha256(), None, None, None, False
            roles = [mark & 3 for mark in row["marks"]]
            pairs = zip([before, *roles] if before is not None else roles, roles if before is not None else roles[1:])
            now["illegal"] += sum(pair not in legal for pair in pairs)
            before = roles[-1]
            for name, bit in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)):
                now[name] += sum(mark & bit > 0 for mark in row["marks"])
            now["cost"] += row["cost"]
            now["distinct"] += row["distinct"] - (last is not None and row["first"] == last)
            first, last = row["first"] if first is None else first, row["last"] if row["last"] is not None else last
            audit.append(row["edits"])
            for role, text in zip(row["roles"], row["texts"]):
                digest.update(f"{chr(10) * started}{role}:{text}".encode())
                started = True
            if row["last_segment"]:
                gaps = 0 if first is None else last - first + 1 - now.pop("distinct")
                yield now | {"id": row["id"], "gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
                now = None

    schema = (
        f"id {whole.schema['id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string, repaired_sha256 string"
    )
    ordered = several.repartition("id").sortWithinPartitions("id", "part", "number")
    return _each(whole, schema, report).unionAll(_each(ordered, schema, report))
