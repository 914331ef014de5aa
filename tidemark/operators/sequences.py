"""Identity, sessions, journeys and funnels over ordered client events.

Events of one actor are ordered by ``(event_ts, event_id)``.  Per-event
results that depend on neighbours (identity fill, session breaks, repeated
screens) use windows over one hour of a session or actor.  What crosses the
hours is carried by a table with one row per hour, so an actor that sends a
large share of all events is never sorted in one task.  Per-actor results such
as funnel steps are joins followed by ``min(struct(...))`` aggregations, which
combine map-side and let adaptive execution split a hot actor's join.

Events need a time, as clean events have.  Inputs are read several times, so
pass stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.selection import group_percentiles

ORDER = ["event_ts", "event_id"]
HOUR = "date_trunc('hour', event_ts)"


def with_identity(events: DataFrame) -> DataFrame:
    """Add ``resolved_user_id`` and ``actor`` to events that have a session.

    An anonymous event takes the user of the latest earlier event of its
    session that has one, else the earliest later one.
    """
    s = events.filter(F.col("session_id").isNotNull()).withColumn("_hour", F.expr(HOUR))
    named = F.when(F.col("user_id").isNotNull(), F.struct(*ORDER, "user_id"))
    hours = s.groupBy("session_id", "_hour").agg(F.min(named)["user_id"].alias("_first"),
                                                 F.max(named)["user_id"].alias("_last"))
    w = Window.partitionBy("session_id").orderBy("_hour")
    hours = hours.select(
        "session_id", "_hour",
        F.last("_last", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.first("_first", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    w = Window.partitionBy("session_id", "_hour").orderBy(*ORDER)
    before = F.last("user_id", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("user_id", ignorenulls=True).over(
        w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    filled = s.withColumn("_before", before).withColumn("_after", after).join(hours, ["session_id", "_hour"])
    resolved = F.coalesce("user_id", "_before", "_earlier", "_after", "_later")
    return (filled.select(*events.columns, resolved.alias("resolved_user_id"))
            .withColumn("actor", F.coalesce(F.col("resolved_user_id"), F.col("session_id"))))


def resolve_identity(clean: DataFrame) -> DataFrame:
    return with_identity(clean).select("event_id", "session_id", "user_id",
                                       "resolved_user_id", "actor")


def with_sessions(events: DataFrame, gap: str = "30 minutes", actor: str = "actor") -> DataFrame:
    """Number each actor's sessions; only a pause longer than ``gap`` starts a new one.

    Adds ``session_no`` (from 1), ``session_key`` (``actor:session_no``) and
    ``session_start``.
    """
    pause = F.expr(f"INTERVAL {gap}")
    w = Window.partitionBy(actor, "_hour").orderBy(*ORDER)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Whether the first event of an hour starts a session is settled from the hour before it.
    broke = F.col("event_ts") > F.lag("event_ts").over(w) + pause
    marked = events.withColumn("_hour", F.expr(HOUR)).withColumn("_start", F.when(broke, F.col("event_ts")))
    hours = marked.groupBy(actor, "_hour").agg(
        F.min("event_ts").alias("_from"), F.max("event_ts").alias("_to"),
        F.count("_start").alias("_starts"), F.max("_start").alias("_latest"))
    wh = Window.partitionBy(actor).orderBy("_hour")
    last_seen = F.lag("_to").over(wh)
    hours = hours.withColumn("_opened", F.when(last_seen.isNull() | (F.col("_from") > last_seen + pause),
                                               F.col("_from")))
    all_starts = F.sum(F.col("_starts") + F.col("_opened").isNotNull().cast("int")).over(
        wh.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.last(F.coalesce("_latest", "_opened"), ignorenulls=True).over(
        wh.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(actor, "_hour", (all_starts - F.col("_starts")).alias("_base"),
                         F.coalesce(F.col("_opened"), carried).alias("_open_since"))
    numbered = (marked.withColumn("_n", F.count("_start").over(so_far))
                .withColumn("_since", F.last("_start", ignorenulls=True).over(so_far))
                .join(hours, [actor, "_hour"]))
    return (numbered.select(*events.columns, (F.col("_base") + F.col("_n")).cast("int").alias("session_no"),
                            F.coalesce("_since", "_open_since").alias("session_start"))
            .withColumn("session_key", F.concat_ws(":", F.col(actor), F.col("session_no"))))


def stitch_sessions(identified: DataFrame, gap: str = "30 minutes") -> DataFrame:
    return with_sessions(identified, gap).select(
        "event_id", "actor", "session_no", "session_key", "session_start")


def user_sessions_table(sessions: DataFrame) -> DataFrame:
    """Per stitched session: span, size, entry and exit screen, bounce and platforms.

    ``sessions`` is ``with_sessions`` output with ``screen_name``.
    """
    first_screen = F.min(F.when(F.col("screen_name").isNotNull(),
                                F.struct(*ORDER, "screen_name")))
    last_screen = F.max(F.when(F.col("screen_name").isNotNull(),
                               F.struct(*ORDER, "screen_name")))
    agg = sessions.groupBy("session_key", "actor").agg(
        F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        first_screen.screen_name.alias("entry_screen"),
        last_screen.screen_name.alias("exit_screen"),
        F.count_distinct("platform").alias("platforms"))
    return agg.select(
        "session_key", "actor", "start_ts", "end_ts",
        (F.unix_micros("end_ts") - F.unix_micros("start_ts")).cast("double")
        .__truediv__(1e6).alias("duration_seconds"),
        "events", "entry_screen", "exit_screen", (F.col("events") == 1).alias("bounce"),
        "platforms")


def collapsed_steps(sessions: DataFrame) -> DataFrame:
    """Screen steps per session with consecutive repeats collapsed, numbered from 1.

    ``previous`` is the screen of the step before, null at the first one.
    """
    keys = ["session_key", "_hour"]
    w = Window.partitionBy(*keys).orderBy(*ORDER)
    s = (sessions.filter(F.col("screen_name").isNotNull()).withColumn("_hour", F.expr(HOUR))
         .select(*keys, "actor", *ORDER, "screen_name", F.lag("screen_name").over(w).alias("_prev")))
    s = s.withColumn("_new", F.coalesce(F.col("_prev") != F.col("screen_name"), F.lit(False)).cast("int"))
    seen = F.struct(*ORDER, "screen_name")
    hours = s.groupBy(*keys).agg(F.min(seen)["screen_name"].alias("_first"),
                                 F.max(seen)["screen_name"].alias("_last"), F.sum("_new").alias("_steps"))
    wh = Window.partitionBy("session_key").orderBy("_hour")
    hours = hours.withColumn("_left", F.lag("_last").over(wh))
    # The first screen of an hour is a step unless the hour before ended on it.
    hours = hours.withColumn("_opens", F.coalesce(F.col("_left") != F.col("_first"), F.lit(True)))
    total = F.sum(F.col("_steps") + F.col("_opens").cast("int")).over(
        wh.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours = hours.select(*keys, "_left", "_opens", (total - F.col("_steps")).alias("_base"))
    numbered = s.withColumn("_n", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).join(hours, keys)
    steps = numbered.filter((F.col("_new") == 1) | (F.col("_prev").isNull() & F.col("_opens")))
    return steps.select("session_key", "actor", (F.col("_base") + F.col("_n")).cast("int").alias("step"),
                        "screen_name", F.coalesce("_prev", "_left").alias("previous"))


def user_journeys(sessions: DataFrame, max_steps: int = 20) -> DataFrame:
    """Ordered screen path per session; only the first ``max_steps`` steps are listed.

    Arrays are bounded by ``max_steps`` whatever the session length.
    """
    steps = collapsed_steps(sessions)
    path = F.array_sort(F.collect_list(F.when(F.col("step") <= max_steps,
                                              F.struct("step", "screen_name"))))
    agg = steps.groupBy("session_key", "actor").agg(
        path.alias("_path"), F.max("step").cast("int").alias("steps"))
    return agg.select("session_key", "actor",
                      F.transform("_path", lambda x: x["screen_name"]).alias("path"),
                      "steps", (F.col("steps") > max_steps).alias("truncated"))


def user_flows(sessions: DataFrame) -> DataFrame:
    """Screen-to-screen transitions over full collapsed paths, with entry and exit."""
    steps = collapsed_steps(sessions)
    moves = steps.select(F.coalesce("previous", F.lit("(entry)")).alias("from_screen"),
                         F.col("screen_name").alias("to_screen"))
    exits = steps.groupBy("session_key").agg(F.max(F.struct("step", "screen_name")).alias("end")).select(
        F.col("end.screen_name").alias("from_screen"), F.lit("(exit)").alias("to_screen"))
    counts = moves.unionByName(exits).groupBy("from_screen", "to_screen").agg(
        F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("from_screen"))
    return counts.withColumn("probability", F.col("transitions") / total)


FUNNEL_STEPS = ("view", "add_to_cart", "purchase")


def funnel_paths(actors: DataFrame, steps=FUNNEL_STEPS, within: str = "72 hours") -> DataFrame:
    """Per actor and reached step: the matched event's time, id and platform.

    Entry is the actor's first step-1 event; each later step is the first
    event of that name strictly after the previous step's event (ties by
    ``event_id``) and at most ``within`` after entry.  Every step is a join
    on actor followed by a ``min(struct)`` aggregation.
    """
    ev = actors.select("actor", "event_name", "event_ts", "event_id", "platform")
    first = (ev.filter(F.col("event_name") == steps[0]).groupBy("actor")
             .agg(F.min(F.struct("event_ts", "event_id", "platform")).alias("m"))
             .select("actor", F.col("m.event_ts").alias("entry_ts"),
                     F.col("m.event_ts").alias("ts"), F.col("m.event_id").alias("id"),
                     F.col("m.platform").alias("entry_platform")))
    reached = [first.withColumn("step", F.lit(1))]
    prev = first
    limit = F.expr(f"INTERVAL {within}")
    for i, name in enumerate(steps[1:], start=2):
        cand = ev.filter(F.col("event_name") == name).alias("c")
        p = prev.alias("p")
        after = ((F.col("c.event_ts") > F.col("p.ts"))
                 | ((F.col("c.event_ts") == F.col("p.ts")) & (F.col("c.event_id") > F.col("p.id"))))
        joined = cand.join(p, F.col("c.actor") == F.col("p.actor")).filter(
            after & (F.col("c.event_ts") <= F.col("p.entry_ts") + limit))
        nxt = (joined.groupBy(F.col("p.actor").alias("actor"), F.col("p.entry_ts").alias("entry_ts"),
                              F.col("p.entry_platform").alias("entry_platform"),
                              F.col("p.ts").alias("prev_ts"))
               .agg(F.min(F.struct(F.col("c.event_ts"), F.col("c.event_id"))).alias("m"))
               .select("actor", "entry_ts", "entry_platform", "prev_ts",
                       F.col("m.event_ts").alias("ts"), F.col("m.event_id").alias("id")))
        reached.append(nxt.withColumn("step", F.lit(i)))
        prev = nxt.drop("prev_ts")
    out = reached[0].withColumn("prev_ts", F.lit(None).cast("timestamp"))
    for r in reached[1:]:
        out = out.unionByName(r)
    names = F.array(*[F.lit(s) for s in steps])
    return out.withColumn("event_name", F.element_at(names, F.col("step")))


def all_steps(segments: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Every step of the funnel for every segment."""
    names = F.array(*[F.lit(s) for s in steps])
    return segments.select("segment", F.posexplode(names).alias("step", "event_name")).withColumn(
        "step", F.col("step") + 1)


def funnel(actors: DataFrame, steps=FUNNEL_STEPS, within: str = "72 hours") -> DataFrame:
    """Actors reaching each step, 0 included, and their share of step-1 actors."""
    reached = funnel_paths(actors, steps, within).groupBy("step").agg(F.count(F.lit(1)).alias("actors"))
    counts = all_steps(actors.sparkSession.range(1).select(F.lit(None).cast("string").alias("segment")), steps).join(
        reached, "step", "left").withColumn("actors", F.coalesce("actors", F.lit(0)))
    entry = F.first(F.when(F.col("step") == 1, F.col("actors")), ignorenulls=True).over(
        Window.partitionBy(F.lit(0)))
    return counts.select(F.col("step").cast("int"), "event_name", "actors",
                         F.try_divide(F.col("actors").cast("double"), entry).alias("share_of_entry"))


def conversion_funnels(actors: DataFrame, steps=FUNNEL_STEPS, within: str = "72 hours") -> DataFrame:
    """Funnel split by the platform of each actor's entry event, with step timing."""
    paths = funnel_paths(actors, steps, within)
    secs = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6
    reached = group_percentiles(paths.withColumnRenamed("entry_platform", "segment"), ["segment", "step"], {
        "p": (secs, [0.5])}).select("segment", "step", F.col("rows").alias("actors"), F.col("p")[0].alias("median_seconds"))
    grid = all_steps(reached.select("segment").distinct(), steps).alias("g")
    r = reached.alias("r")
    agg = grid.join(r, F.col("g.segment").eqNullSafe(F.col("r.segment")) & (F.col("g.step") == F.col("r.step")),
                    "left").select("g.segment", "g.step", "event_name",
                                   F.coalesce("actors", F.lit(0)).alias("actors"), "median_seconds")
    w = Window.partitionBy("segment").orderBy("step")
    prev = F.lag("actors").over(w)
    return agg.select("segment", F.col("step").cast("int"), "event_name", "actors",
                      F.when(F.col("step") > 1, 1 - F.try_divide(F.col("actors").cast("double"), prev)).alias("drop_off"),
                      "median_seconds")
