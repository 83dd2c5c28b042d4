"""Cheapest repair of chat conversations whose turns are out of order, lost, empty or cut off.

A repaired conversation is empty, or a system turn at most, then user and assistant turns
by turns, the assistant last. Every turn is kept, given another role or deleted, and empty
turns may be inserted. The repair is a shortest path through a graph whose nodes are the
turn reached and the role last written. Each edge has one whole number as its weight: the
cost in the high digits, and below it the letters of its edits in the digits that belong
to its turn, filled up with zeros at the end. The smallest sum of weights is therefore the
cheapest repair, and among equals the one whose edit letters come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from contractflow.session import scratch_dir

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
FAULTS = ("blank", "duplicate", "truncated")
#: Turns whose letters share a weight. After these, the paths so far are ranked and the digits begin anew.
STRETCH = 64
#: Edits: keep, delete, change the role to user or assistant, insert a user or assistant turn.
LETTERS = {"D": 1, "U": 2, "A": 2, "K": 3, "u": 4, "a": 4}
AUDIT = str.maketrans("UAua", "IIRR")
_SLOT = 9  # bits: up to two inserted turns and the turn's own edit, three bits each
_ROLE_AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow an initial


@dataclass(frozen=True)
class Costs:
    """Price of each edit; ``cut_off`` is added for every truncated turn that is not deleted."""

    change_role: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


class Turn(NamedTuple):
    """What a repair needs to know of a turn: its role's initial and its fault, if any."""

    initial: str
    fault: str | None


def _slot(edits: str) -> int:
    return sum(LETTERS[letter] << (_SLOT - 3 * (k + 1)) for k, letter in enumerate(edits))


@cache
def _edges(turn: Turn, costs: Costs) -> list[tuple[str, str, int, int, str]]:
    """Ways past a turn: role before, role after, cost, edit digits, edits."""
    ways = []
    for before in _ROLE_AFTER:
        for inserted, role in _insertions(before):
            price = costs.insert * len(inserted)
            ways.append((before, role, price + costs.delete, inserted + "D"))
            if turn.fault not in ("blank", "duplicate"):
                price += costs.cut_off * (turn.fault == "truncated")
                if turn.initial and turn.initial in _ROLE_AFTER[role]:
                    ways.append((before, turn.initial, price, inserted + "K"))
                for other in "ua":
                    if other in _ROLE_AFTER[role]:
                        ways.append((before, other, price + costs.change_role, inserted + other))
    return [(before, after, price, _slot(edits), edits) for before, after, price, edits in ways]


def _insertions(role: str) -> Iterator[tuple[str, str]]:
    """Up to two turns inserted after a role, and the role then last. More of them never pay."""
    inserted = ""
    for _ in range(3):
        yield inserted, role
        role = "a" if role == "u" else "u"
        inserted += role.upper()


def cheapest_edits(turns: Iterable[Turn], costs: Costs = Costs()) -> tuple[int, list[str]]:
    """Least cost and the edits at each turn; turns inserted at the end stand in a last entry."""
    # Per role last written: the weight, and the edits so far as a chain from the last one back.
    paths: dict[str, tuple[int, tuple | None]] = {"": (0, None)}
    place = STRETCH
    high = 3 + _SLOT * STRETCH  # bits below the cost: a rank, then the digits of the stretch
    for turn in turns:
        if not place:
            order = {low: k for k, low in enumerate(sorted({w % (1 << high) for w, _ in paths.values()}))}
            paths = {r: ((w >> high << 3 | order[w % (1 << high)]) << high - 3, e) for r, (w, e) in paths.items()}
            place = STRETCH
        place -= 1
        after: dict[str, tuple[int, str, str]] = {}
        for before, role, price, slot, edits in _edges(turn, costs):
            if before in paths:
                weight = paths[before][0] + (price << high) + (slot << _SLOT * place)
                if role not in after or weight < after[role][0]:
                    after[role] = (weight, before, edits)
        paths = {role: (weight, (edits, paths[before][1])) for role, (weight, before, edits) in after.items()}
    ends = [
        ((weight + (costs.insert * len(inserted) << high) << _SLOT) + _slot(inserted), inserted, chain)
        for before, (weight, chain) in paths.items()
        for inserted, role in _insertions(before)
        if role == "a" or (role == "" and not inserted)
    ]
    weight, inserted, chain = min(ends, key=lambda end: end[0])
    edits = [inserted]
    while chain:
        edits.append(chain[0])
        chain = chain[1]
    return weight >> high + _SLOT, edits[::-1]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fault, place)``: first fault and place of every turn in its conversation.

    Turns are taken in the order of ``turn`` with nulls first, then by role and text. A
    null role or text counts as one space. Other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    order = (F.col("turn").asc_nulls_first(), "role", "text")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(*ENDINGS), "truncated")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order, "copy"))
    return rows.withColumn("copy", copy).select("conv_id", "turn", "role", "text", fault.alias("fault"), place.alias("place"))


def _sorted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def repairs(numbered: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: its faults, and the cost and edits of its cheapest repair.

    ``gaps`` counts the turn numbers missing between the first and the last one, ``illegal``
    the neighbouring turns whose roles cannot follow each other. ``edits`` holds the edits
    at each turn (see ``LETTERS``) and those after the last one, ``audit`` the initials of
    Keep, Rerole, Delete and Insert in order. A task holds what it knows of one conversation's
    turns, but not their texts.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(_sorted_rows(batches), itemgetter(0)):
            _, numbers, initials, faults, _ = zip(*group, strict=True)
            known = {n for n in numbers if n is not None}
            cost, edits = cheapest_edits(map(Turn, initials, faults), costs)
            row = {
                "conv_id": conv_id,
                "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
                **{fault: faults.count(fault) for fault in FAULTS},
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
                "cost": cost,
                "audit": "".join(edits).translate(AUDIT),
                "edits": edits,
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    key = numbered.schema["conv_id"].dataType
    counts = ("gaps", *FAULTS, "illegal", "cost")
    fields = [("conv_id", to_arrow_type(key)), *((name, pa.int64()) for name in counts)]
    schema = pa.schema([*fields, ("audit", pa.string()), ("edits", pa.list_(pa.string()))])
    facts = numbered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault", "place")
    return facts.sortWithinPartitions("conv_id", "place").mapInArrow(repair, from_arrow_schema(schema))


def repaired_turns(numbered: DataFrame, repaired: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)`` after the edits; ``position`` rises within a conversation."""
    own = F.element_at("edits", F.col("place"))
    end = F.when(F.col("place") == F.size("edits") - 1, F.element_at("edits", -1)).otherwise("")
    letters = F.regexp_extract_all(F.concat(own, end), F.lit("[^D]"), F.lit(0))
    edit = F.col("edit")
    return (
        numbered.join(repaired.select("conv_id", "edits"), "conv_id")
        .select("conv_id", "place", "role", "text", F.posexplode(letters).alias("k", "edit"))
        .select(
            "conv_id",
            (F.col("place").cast("long") * 8 + F.col("k")).alias("position"),
            F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant").alias("role"),
            F.when(edit.isin("U", "A"), "").otherwise(F.col("text")).alias("text"),
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the lines ``role:text`` of each conversation, read in order as a stream."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(_sorted_rows(batches), itemgetter(0)):
            content = sha256()
            for _, place, line in group:
                content.update(("\n" if place > 1 else "").encode() + line.encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "sha256": content.hexdigest()}], schema)

    schema = pa.schema([("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)), ("sha256", pa.string())])
    # The window also keeps all turns of a conversation in one partition.
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("position"))
    lines = turns.select("conv_id", place.alias("place"), F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.sortWithinPartitions("conv_id", "place").mapInArrow(digest, from_arrow_schema(schema))


def repair_report(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """``repairs`` of all conversations with ``repaired_sha256``, the digest of the repaired turns."""
    numbered = numbered_turns(turns)
    folder = scratch_dir(turns.sparkSession, "conversation-repairs")
    repairs(numbered, costs).write.parquet(folder)
    repaired = turns.sparkSession.read.parquet(folder)
    digests = conversation_digests(repaired_turns(numbered, repaired)).withColumnRenamed("sha256", "repaired_sha256")
    nothing = F.lit(sha256().hexdigest())
    return repaired.drop("edits").join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
