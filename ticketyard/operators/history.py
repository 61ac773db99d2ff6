"""Tables over time: who led an agent when, how many tickets were open, and what
tickets looked like at a past moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketyard.functions.text import empty_as_null
from ticketyard.functions.times import wall_time
from ticketyard.operators.audit import audit_field_changes, ticket_audit_trail
from ticketyard.operators.reports import finished_measures, merged_partials, partial_measures
from ticketyard.sources.intermediate import stored

ATTRIBUTES = ["supervisor", "manager", "tenure_bucket"]


# -- agents ------------------------------------------------------------------
def agent_periods(staging: DataFrame) -> DataFrame:
    """(agent_name, periods): the attributes of each staged agent over the batches,
    as an array of (valid_from, supervisor, manager, tenure_bucket) in order.

    A batch decides each column alone: its only value, or of several the one that
    was valid before, else the smallest; without a value the column stays. Rows
    are brought down to one per agent and batch before an agent's batches meet."""
    batches = staging.where("agent_name is not null").groupBy("agent_name", "load_timestamp").agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in ATTRIBUTES])
    ordered = batches.groupBy("agent_name").agg(F.array_sort(F.collect_list(F.struct("load_timestamp", *ATTRIBUTES))).alias("batches"))
    none = F.array().cast("array<struct<valid_from: timestamp_ntz, supervisor: string, manager: string, tenure_bucket: string>>")

    def followed(periods: Column, batch: Column) -> Column:
        last = F.get(periods, F.size(periods) - 1)
        values = [F.when((F.size(batch[c]) == 0) | F.array_contains(batch[c], F.coalesce(last[c], F.lit("\0"))), last[c]).otherwise(F.get(batch[c], F.lit(0))) for c in ATTRIBUTES]
        changed = F.lit(False)
        for c, value in zip(ATTRIBUTES, values):
            changed = changed | ~value.eqNullSafe(last[c])
        new = F.struct(batch["load_timestamp"].alias("valid_from"), *[v.alias(c) for c, v in zip(ATTRIBUTES, values)])
        return F.when((F.size(periods) == 0) | changed, F.concat(periods, F.array(new))).otherwise(periods)

    return ordered.select("agent_name", F.aggregate("batches", none, followed).alias("periods"))


def agent_history(staging: DataFrame) -> DataFrame:
    """One row per agent and period of unchanged attributes; the last one has no end."""
    rows = agent_periods(staging).select("agent_name", "periods", F.posexplode("periods").alias("at", "period"))
    return rows.select("agent_name", *[f"period.{c}" for c in ATTRIBUTES], "period.valid_from", F.get("periods", F.col("at") + 1)["valid_from"].alias("valid_to"))


LEVELS = {0: "agent", 1: "supervisor", 3: "manager", 7: "total"}


def management_scorecard(fact: DataFrame, agentes: DataFrame, staging: DataFrame) -> DataFrame:
    """Monthly tickets, mean score and mean response minutes per agent, supervisor,
    manager and in total. A ticket counts for those who led its agent when it was
    loaded, or whom ``agentes`` names where staging doesn't tell.

    Tickets are summed per month, agent and load time before they meet the agents'
    histories, of which each agent has one row."""
    tickets = fact.where("order_date_time is not null").withColumn("month", F.trunc(F.to_date("order_date_time"), "month"))
    summed = tickets.groupBy("month", "id_agente", "fecha_creacion").agg(*partial_measures(derive_response_time=True))
    known = agentes.select("id_agente", "agent_name", *[empty_as_null(c).alias(f"now_{c}") for c in ATTRIBUTES[:2]])
    led = summed.join(known, "id_agente", "left").join(agent_periods(staging), "agent_name", "left")
    past = F.filter("periods", lambda p: p["valid_from"] <= F.col("fecha_creacion"))
    led = led.withColumn("then", F.get(past, F.size(past) - 1))
    leaders = [F.when(F.col("then").isNotNull(), F.col(f"then.{c}")).otherwise(F.col(f"now_{c}")).alias(c) for c in ATTRIBUTES[:2]]
    rows = led.select("month", "agent_name", *leaders, *[c for c in summed.columns if c.startswith("_")])
    # The month is never null, so a null one marks the row over all months.
    rolled = rows.rollup("month", "manager", "supervisor", "agent_name").agg(F.grouping_id().alias("id"), *merged_partials()).where("month is not null")
    level = F.element_at(F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair]), F.col("id").cast("int"))
    tickets_, csat, _, response = finished_measures(derive_response_time=True)
    return rolled.select("month", level.alias("level"), "manager", "supervisor", "agent_name", tickets_, csat, response)


# -- open tickets --------------------------------------------------------------
def ticket_backlog(fact: DataFrame, canales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Reported, answered and still open tickets per channel and day from ``first``
    to ``last``, and the most that were open at one moment.

    A ticket is open from its report until its answer. Events are summed per
    moment, followed within each hour, and only sums per hour run through the
    whole time of a channel, so a busy channel is spread over its hours."""
    begin, end = wall_time(first), wall_time(last + dt.timedelta(days=1))
    reported, answered = F.col("issue_reported_at"), F.greatest("issue_reported_at", "issue_responded")
    opens = (F.col("issue_responded").isNull() | (F.col("issue_responded") > reported)).cast("long")

    def event(at: Column, new: int, done: int, change: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(new).alias("reported"), F.lit(done).alias("answered"), change.alias("change"))

    tickets = fact.where(reported.isNotNull())
    answer = F.when(F.col("issue_responded").isNotNull(), event(answered, 0, 1, -opens))
    events = tickets.select("id_canal", F.inline(F.array_compact(F.array(event(reported, 1, 0, opens), answer))))
    sums = [F.sum(c).alias(c) for c in ("reported", "answered", "change")]
    # What came before the first day only matters as the number then open.
    events = events.withColumn("at", F.greatest("at", begin - F.expr("interval 1 hour"))).groupBy("id_canal", "at").agg(*sums)
    named = stored(events.join(canales.select("id_canal", "channel_name"), "id_canal", "left").select("channel_name", "at", "reported", "answered", "change"), "events")
    hours = F.explode(F.sequence(begin, end - F.expr("interval 1 hour"), F.expr("interval 1 hour"))).alias("at")
    zero = F.lit(0).cast("long")
    grid = named.select("channel_name").distinct().select("channel_name", hours, zero.alias("reported"), zero.alias("answered"), zero.alias("change"))
    moments = named.where(F.col("at") < end).unionByName(grid).groupBy("channel_name", "at").agg(*sums).withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))
    so_far = F.sum("change").over(Window.partitionBy("channel_name", "hour").orderBy("at"))
    by_hour = moments.withColumn("so_far", so_far).groupBy("channel_name", "hour").agg(*sums, F.max("so_far").alias("peak"))
    open_ = F.sum("change").over(Window.partitionBy("channel_name").orderBy("hour"))
    followed = by_hour.withColumn("open", open_).withColumn("peak", F.col("open") - F.col("change") + F.col("peak")).where(F.col("hour") >= begin)
    return followed.groupBy(F.to_date("hour").alias("day"), "channel_name").agg(
        *sums[:2], F.max_by("open", "hour").alias("open_at_end"), F.max("peak").alias("peak_open")
    )


# -- tickets at a past moment ----------------------------------------------------
TRACKED = {"Unique_ID": ("unique_id", "string"), "ID_Agente": ("id_agente", "long"), "CSAT_Score": ("csat_score", "int"), "Item_Price": ("item_price", "decimal(10,2)")}


def tickets_as_of(fact: DataFrame, audit: DataFrame, moment: dt.datetime) -> DataFrame:
    """The tickets that existed at ``moment`` with their tracked columns as they
    were, and when they were deleted since.

    The audit log is undone: a column takes the old value of its earliest change
    after the moment. Deleted tickets start from what their deletion has logged."""
    at, order = wall_time(moment), F.struct("fecha_proceso", "id_proceso")
    trail = ticket_audit_trail(audit, fact)
    later = trail.where((F.col("operacion") == "UPDATE") & (F.col("fecha_proceso") > at)).select("id_ticket", "id_proceso")
    changes = audit_field_changes(audit.where("nombre_tabla = 'FACT_SUPPORT'")).join(later, "id_proceso")
    first = [F.min_by(F.struct("old_value"), F.when(F.col("field") == field, order)).alias(f"old_{c}") for field, (c, _) in TRACKED.items()]
    undone = stored(changes.groupBy("id_ticket").agg(*first), "undone")

    gone = trail.where("operacion = 'DELETE' and current_unique_id is null").groupBy("id_ticket").agg(F.min_by(F.struct("fecha_proceso", "mensaje"), order).alias("d"))
    logged = lambda label: empty_as_null(F.regexp_extract("d.mensaje", rf"(?m)^{label}: (.*)$", 1))
    deleted = gone.where(F.col("d.fecha_proceso") > at).select(
        "id_ticket", logged("Unique_ID").alias("unique_id"), F.lit(None).cast("long").alias("id_agente"), logged("CSAT_Score").try_cast("int").alias("csat_score"),
        F.lit(None).cast("decimal(10,2)").alias("item_price"), F.col("d.fecha_proceso").alias("deleted_at"),
    )
    existing = fact.where(F.col("fecha_creacion").isNull() | (F.col("fecha_creacion") <= at))
    tickets = existing.select("id_ticket", *[c for c, _ in TRACKED.values()], F.lit(None).cast("timestamp_ntz").alias("deleted_at")).unionByName(deleted)
    old = [F.when(F.col(f"old_{c}").isNotNull(), F.col(f"old_{c}.old_value").try_cast(t)).otherwise(F.col(c)).alias(c) for c, t in TRACKED.values()]
    return tickets.join(undone, "id_ticket", "left").select("id_ticket", *old, "deleted_at")
