"""Repair of conversation structure at the least cost.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns by turns, ending with the assistant. Turns come in the order of
their number (those without one first, ties by role and text). A turn is at fault if
it is blank, repeats an earlier turn's role and text, or ends without ``.``, ``!`` or
``?``; the first of these counts. The repair may, for each turn,

* keep it (K, free), give it the role that fits (R, costs 2), or delete it (D, 3;
  the only choice for blank and repeated turns), and
* insert an empty user or assistant turn anywhere (I, 2).

Truncated turns that stay add 1. The letters of the edits in order are the audit. Of
all cheapest repairs the one with the least audit in character order is taken.

The search runs over a lattice: the turns handled so far, times the role of the last
turn kept. Two Dijkstra searches, one from each end, run until no cheaper or equally
cheap crossing can follow. A walk over the nodes that lie on cheapest paths then takes
the least letter at each step, which gives the least audit over all crossings.

Conversations are searched in parts of ``part_turns`` turns, so one that holds much of
the table is spread over tasks. Only four numbers pass between parts: the least cost
to finish from each state. The result is that of a search over the whole.

Edge cases: null roles and texts read as empty. Turns without a conversation id take no
part. Repeated rows are repeated turns. Without turns the results are empty. Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.llm.columns import WHITE_SPACE
from logsignal.session import cut_lineage, scratch_path, ship_package

# States: nothing kept yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
AFTER = {"s": 1, "u": 2, "a": 3}
FOLLOWS = {("s", 0), ("u", 0), ("u", 1), ("u", 3), ("a", 2)}
FITTING = "uuau"  # the role to insert, or to give a turn, in each state
NEVER = 1 << 40
SOUND_ENDS = [0, NEVER, NEVER, 0]
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1


def turn_edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of the edits of one turn, in the order of the letters.

    ``code`` is ``-`` for a turn that must go, else its role's initial (x: none that fits),
    as a capital if the turn is truncated.
    """
    edits = [("D", DELETE, state)]
    if code != "-":
        extra = TRUNCATED * code.isupper()
        if (code.lower(), state) in FOLLOWS:
            edits.append(("K", extra, AFTER[code.lower()]))
        edits.append(("R", RENAME + extra, AFTER[FITTING[state]]))
    return edits


EDITS = {(code, state): turn_edits(code, state) for code in "-suaxSUAX" for state in STATES}
BACK = {(code, to): [(cost, state) for state in STATES for _, cost, after in EDITS[code, state] if after == to]
        for code in "-suaxSUAX" for to in STATES}
INSERTED = [AFTER[role] for role in FITTING]


def cheapest_edits(codes: str, state: int, ends: list[int], last: bool) -> tuple[int, str, int]:
    """Cost, audit and final state of the cheapest repair of some turns from ``state`` on.

    ``ends`` holds what it costs to go on from each state after the turns. Turns are only
    inserted after the last one if ``last``; else the next part does that.
    """
    n = len(codes)

    def ahead(i: int, q: int):
        if i < n:
            for letter, cost, to in EDITS[codes[i], q]:
                yield letter, cost, (i + 1, to)
        if i < n or last:
            yield "I", INSERT, (i, INSERTED[q])

    def behind(i: int, q: int):
        if i:
            for cost, before in BACK[codes[i - 1], q]:
                yield cost, (i - 1, before)
        if i < n or last:
            for before in STATES:
                if INSERTED[before] == q:
                    yield INSERT, (i, before)

    start = (0, state)
    reached, wanted = {start: 0}, {(n, q): ends[q] for q in STATES if ends[q] < NEVER}
    done, finished = {}, set()
    # Of equally cheap nodes, those nearer to each search's own end come first.
    forward, reverse = [(0, start)], [(cost, -i, q) for (i, q), cost in wanted.items()]
    heapq.heapify(reverse)
    best = wanted.get(start, NEVER)
    while forward and reverse and forward[0][0] + reverse[0][0] <= best:
        if forward[0][0] <= reverse[0][0]:
            cost, node = heapq.heappop(forward)
            if node in done:
                continue
            done[node] = cost
            for _, step, to in ahead(*node):
                if cost + step < reached.get(to, NEVER):
                    reached[to] = cost + step
                    heapq.heappush(forward, (cost + step, to))
                    best = min(best, cost + step + wanted.get(to, NEVER))
        else:
            cost, i, q = heapq.heappop(reverse)
            if (-i, q) in finished:
                continue
            finished.add((-i, q))
            for step, before in behind(-i, q):
                if cost + step < wanted.get(before, NEVER):
                    wanted[before] = cost + step
                    heapq.heappush(reverse, (cost + step, -before[0], before[1]))
                    best = min(best, cost + step + reached.get(before, NEVER))

    # Nodes of the forward search from which a cheapest path leads on to a crossing.
    useful = set()

    def leads_on(cost: int, to: tuple[int, int]) -> bool:
        return cost + wanted.get(to, NEVER) == best or to in useful and done[to] == cost

    for node, cost in reversed(done.items()):
        if cost + wanted.get(node, NEVER) == best or any(leads_on(cost + step, to) for _, step, to in ahead(*node)):
            useful.add(node)
    node, cost, audit = start, 0, []
    while node[0] < n or cost + ends[node[1]] != best:
        letter, step, node = min((letter, step, to) for letter, step, to in ahead(*node) if leads_on(cost + step, to))
        cost += step
        audit.append(letter)
    return best, "".join(audit), node[1]


def crossing_costs(codes: str, last: bool) -> list[list[int]]:
    """The least cost to bring some turns from each state to each state."""
    def with_inserts(costs: list[int]) -> list[int]:
        for _ in range(2):
            costs = [min([costs[q], *(costs[p] + INSERT for p in STATES if INSERTED[p] == q)]) for q in STATES]
        return costs

    found = []
    for start in STATES:
        costs = [0 if q == start else NEVER for q in STATES]
        for code in codes:
            costs = with_inserts(costs)
            costs = [min([costs[p] + cost for cost, p in BACK[code, q]], default=NEVER) for q in STATES]
        found.append(with_inserts(costs) if last else costs)
    return found


def kept_roles(audit: str, codes: str, state: int) -> str:
    """For each edit the role's initial that it gives, or ``-`` where the role stays or the turn goes."""
    roles, turn = [], iter(codes)
    for letter in audit:
        code = next(turn) if letter != "I" else "x"
        roles.append(FITTING[state] if letter in "IR" else "-")
        state = {"D": state, "K": AFTER.get(code.lower())}.get(letter, INSERTED[state])
    return "".join(roles)


def numbered_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn with its place in the conversation, its fault and its code for the search."""
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"))
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    again = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(bare == "", "blank").when(F.col("again"), "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return rows.withColumn("again", again).withColumn("fault", F.coalesce(fault, F.lit(""))).select(
        "conv", (F.row_number().over(order) - 1).cast("long").alias("place"), "turn", "role", "text", "fault",
        F.concat(F.lag(initial).over(order), initial).alias("pair"),
        F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("code"))


def planned_edits(numbered: DataFrame, part_turns: int) -> DataFrame:
    """``(conv, part, cost, audit, roles)``: the edits of every part of every conversation."""
    ends, by_part = F.array(*map(F.lit, SOUND_ENDS)), Window.partitionBy("conv")
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "")
    parts = cut_lineage(numbered.groupBy("conv", F.floor(F.col("place") / part_turns).cast("int").alias("part")).agg(
        codes.alias("codes")).withColumn("last", F.max("part").over(by_part) == F.col("part")))

    @F.pandas_udf("array<array<long>>")
    def crossing(codes: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([crossing_costs(*x) for x in zip(codes, last, strict=True)])

    @F.udf("array<array<long>>")
    def ends_of_parts(costs):
        """What it costs to finish after each part, from the last part to the first."""
        found = [SOUND_ENDS]
        for part in reversed(costs[1:]):
            found.append([min(cost + end for cost, end in zip(row, found[-1], strict=True)) for row in part["costs"]])
        return [[min(end, NEVER) for end in x] for x in reversed(found)]

    @F.pandas_udf("array<struct<cost: long, audit: string, state: int, roles: string>>")
    def search(codes: pd.Series, part: pd.Series, last: pd.Series, ends: pd.Series) -> pd.Series:
        known, found = {}, []
        for text, number, is_last, end in zip(codes, part, last, ends, strict=True):
            key = (text, number > 0, is_last, tuple(end))
            if key not in known:
                plans = [cheapest_edits(text, state, key[3], is_last) for state in (STATES if number else [0])]
                known[key] = [(cost, audit, to, kept_roles(audit, text, state)) for state, (cost, audit, to) in enumerate(plans)]
            found.append(known[key])
        return pd.Series(found)

    @F.udf("array<int>")
    def states_before(parts):
        """The state in which each part begins."""
        found = [0]
        for part in parts[:-1]:
            found.append(part["states"][found[-1]])
        return found

    one = parts.filter("last and part = 0").withColumn("ends", ends)
    several = parts.join(parts.filter("part = 1").select("conv"), "conv")
    steps = several.withColumn("costs", crossing("codes", "last")).groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("steps"))
    several = several.join(steps.select("conv", F.posexplode(ends_of_parts("steps")).alias("part", "ends")), ["conv", "part"])
    single = one.withColumn("plan", search("codes", "part", "last", "ends")[0]).select("conv", "part", "plan.*")
    plans = cut_lineage(several.withColumn("plans", search("codes", "part", "last", "ends")).select("conv", "part", "plans"))
    begun = plans.groupBy("conv").agg(states_before(F.array_sort(F.collect_list(F.struct("part", F.col("plans.state").alias("states"))))).alias("begun"))
    joined = plans.join(begun.select("conv", F.posexplode("begun").alias("part", "begin")), ["conv", "part"])
    # A part's cost includes all that follow, so the first part has the conversation's.
    return single.unionByName(joined.select("conv", "part", F.get("plans", F.col("begin")).alias("plan")).select("conv", "part", "plan.*"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", part_turns: int = 1000) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the repaired turns.

    The report has ``gaps`` (missing turn numbers), the turns with each fault, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit``. The repaired turns have their
    ``place`` from 0, the edit that made them, ``role`` and ``text``.
    """
    spark = turns.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "numbered-turns")
    numbered_turns(turns, id_col, turn_col, role_col, text_col).write.parquet(path)
    numbered = spark.read.parquet(path)
    plans = cut_lineage(planned_edits(numbered, part_turns))

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = numbered.groupBy("conv").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"))
    audits = plans.groupBy("conv").agg(F.max_by("cost", -F.col("part")).alias("cost"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda x: x["audit"]), "").alias("audit"))
    report = counts.join(audits, "conv").withColumnRenamed("conv", id_col)

    # An edit's turn is the number of turns that earlier edits of the part have used up.
    used = F.length(F.translate(F.left("audit", F.col("k")), "I", ""))
    edits = plans.filter("audit <> ''").withColumn("k", F.explode(F.sequence(F.lit(1), F.length("audit")))).select(
        "conv", "part", "k", F.substr("audit", F.col("k"), F.lit(1)).alias("edit"), F.substr("roles", F.col("k"), F.lit(1)).alias("given"),
        (F.col("part").cast("long") * part_turns + used - 1).alias("place")).filter("edit <> 'D'")
    stays = edits.filter("edit <> 'I'").join(numbered.select("conv", "place", "role", "text"), ["conv", "place"])
    repaired = stays.unionByName(edits.filter("edit = 'I'").withColumns({"role": F.lit(""), "text": F.lit("")}))
    place = F.row_number().over(Window.partitionBy("conv").orderBy("part", "k")) - 1
    return report, repaired.select(
        F.col("conv").alias(id_col), place.cast("long").alias("place"), "edit",
        F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant").otherwise(F.col("role")).alias("role"), "text")


def joined_digests(rows: DataFrame, id_col: str, order_col: str, line_col: str) -> DataFrame:
    """``(<id_col>, sha256)``: the checksum of each group's lines in order, joined by line feeds.

    Lines are hashed as they pass by, so no group is ever held in memory.
    """
    def digest(batches):
        current, state = None, None
        for batch in batches:
            ids, sums = [], []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if state is None or key != current:
                    if state is not None:
                        ids.append(current)
                        sums.append(state.hexdigest())
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema[0].type), pa.array(sums, pa.string())], names=["id", "sha256"])
            kind = batch.schema[0].type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], names=["id", "sha256"])

    ship_package(rows.sparkSession)
    ordered = rows.select(F.col(id_col).alias("id"), order_col, line_col).repartition("id").sortWithinPartitions("id", order_col)
    return ordered.mapInArrow(digest, f"id {rows.schema[id_col].dataType.simpleString()}, sha256 string").withColumnRenamed("id", id_col)
