"""Requests for unique keys that apply one after another.

A request may take a key only if no other row holds it at that moment, which
depends on the requests before it. All of them are settled together in a few
rounds of windows. A round takes a verdict on every request as given, follows
each row through its own requests to know which key it holds when, and counts
the holders of each key over time to judge all requests again. Verdicts only
depend on earlier requests, so those that a round doesn't change are right.

Long runs, where each row waits for the next one's key, would take a round for
each link. A request whose key is held by a row that tries to leave it has the
verdict of that attempt, so verdicts are passed along whole runs at once, by
doubling the length of the links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketyard.sources.intermediate import stored


def _before(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _judged(requests: DataFrame, holders: DataFrame) -> DataFrame:
    """Judge all requests again, with `accepted` as the verdicts so far. Adds
    `taken`, the new `verdict`, and `follows`, a request with the same verdict."""
    own = _before(Window.partitionBy("row").orderBy("at"))
    moved = F.last(F.when(F.col("accepted") & ~F.col("delete"), F.struct("key")), ignorenulls=True).over(own)
    known = requests.withColumn("held", F.coalesce(moved["key"], F.col("first_key")))

    def event(key: str, n: Column, request: Column, leaver: Column, step: int) -> Column:
        return F.struct(F.col(key).alias("key"), "at", F.lit(step).alias("step"), n.alias("n"), "row", leaver.alias("leaver"), request.alias("request"))

    kind = F.struct(*[F.col(c) for c in known.columns])
    nobody, nothing = F.lit(None).cast("long"), F.when(F.lit(False), kind)
    moves = F.col("can") & (F.col("delete") | ~F.col("key").eqNullSafe(F.col("held")))
    events = known.select(F.inline(F.array_compact(F.array(
        event("key", F.lit(0), kind, nobody, 0),
        F.when(moves & F.col("accepted") & ~F.col("delete"), event("key", F.lit(1), nothing, nobody, 1)),
        F.when(moves, event("held", -F.col("accepted").cast("int"), nothing, F.col("change_id"), 1)),
    ))))
    first = holders.select("key", F.lit(None).cast(requests.schema["at"].dataType).alias("at"), F.lit(1).alias("step"), F.lit(1).alias("n"), "row", nobody.alias("leaver"))
    by_key = _before(Window.partitionBy("key").orderBy(F.col("at").asc_nulls_first(), "step"))
    asked = events.unionByName(first, allowMissingColumns=True).select(
        "step", "request", F.sum("n").over(by_key).alias("n"), F.last(F.when(F.col("step") == 1, F.struct("leaver", "row", "n")), ignorenulls=True).over(by_key).alias("last")
    ).where("step = 0").select("request.*", "n", "last")
    others = F.coalesce(F.col("n"), F.lit(0)) - F.col("key").eqNullSafe(F.col("held")).cast("int")
    judged = asked.withColumn("taken", ~F.col("delete") & (others > 0)).withColumn("verdict", F.col("can") & ~F.col("taken"))
    same = F.col("can") & ~F.col("delete") & (F.col("last.row") != F.col("row")) & (F.col("verdict") == (F.col("last.n") < 0))
    return judged.withColumn("follows", F.when(same, F.col("last.leaver"))).drop("held", "n", "last")


def _passed_on(judged: DataFrame) -> DataFrame:
    """The requests with the verdicts from the ends of the runs that they are in."""
    links = stored(judged.where("follows is not null").select("change_id", F.col("follows").alias("end")), "links")
    while True:
        next_ = links.select(F.col("change_id").alias("end"), F.col("end").alias("further"))
        links = stored(links.join(next_, "end", "left").select("change_id", F.coalesce("further", "end").alias("end"), F.col("further").isNotNull().alias("longer")), "links")
        if links.where("longer").isEmpty():
            break
    ends = judged.select(F.col("change_id").alias("end"), F.col("verdict").alias("given"))
    joined = judged.join(links.drop("longer"), "change_id", "left").join(ends, "end", "left")
    return joined.withColumn("accepted", F.coalesce("given", "verdict")).drop("end", "given", "taken", "verdict", "follows")


def taken_keys(requests: DataFrame, holders: DataFrame) -> DataFrame:
    """(change_id, taken): whether another row holds the key that a request asks
    for when its turn comes.

    `requests` has change_id, row, at (their order), delete, key, and `can`: whether
    the request breaks no other rule. `holders` has the key of each row at the
    start. Repeated keys among them are all held; requests for rows that don't
    exist then must not be given.
    """
    state = requests.join(holders.select("row", F.col("key").alias("first_key")), "row", "left").withColumn("accepted", F.col("can"))
    while True:
        judged = stored(_judged(state, holders), "verdicts")
        if judged.where("accepted <> verdict").isEmpty():
            return judged.select("change_id", "taken")
        state = _passed_on(judged)
