"""A whole change log applied as if its requests came one by one, without a loop over requests.

Each request is judged on what exists at its ``seq``. Four timelines make that possible:

- Titles and lives of tasks. A request that selects by title meets the tasks that have this
  title at the time. States (task, title) move on whenever a title changes; a task ends with its first deletion.
- Owners. A request that moves all tasks of a user is linked to the next one that moves the
  tasks of its target. Following these links by pointer jumping gives the final owner
  of every task after a logarithmic number of joins over the requests, not the tasks.
- Names. A name is known if its latest creation is later than its latest removal. Safe removals
  count only where the user owns no task at the time. A name that is removed and created
  again is a new user with a new id.
- Subscriptions. Of all requests about one user and topic, the last one decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskmill.functions.dates import ntz_literal
from taskmill.functions.text import is_blank
from taskmill.operators import changes as ch
from taskmill.operators.keys import append_with_ids, max_id, register_topics, smallest_id_by_name, sorted_parts
from taskmill.session import RunSettings, checkpoint_root
from taskmill.sources.tables import Workspace

START, FOREVER = -(1 << 62), 1 << 62  # before and after every request
BLOCK_BITS = 16  # a key's rows are searched in blocks of 65,536 seq values, so a hot key is spread over tasks


def next_after(events: DataFrame, marks: DataFrame) -> DataFrame:
    """``(key, seq, next)``: for every event the smallest later ``seq`` of a mark with the same key, or NULL."""
    rows = (
        events.select("key", "seq", F.lit(None).cast("long").alias("mark"))
        .union(marks.select("key", "seq", F.col("seq").alias("mark")))
        .where(F.col("key").isNotNull())
        .groupBy("key", "seq")
        .agg(F.max("mark").alias("mark"))
        .withColumn("block", F.shiftright("seq", BLOCK_BITS))
    )
    before = (Window.unboundedPreceding, -1)
    in_block = Window.partitionBy("key", "block").orderBy(F.desc("seq")).rowsBetween(*before)
    later_blocks = Window.partitionBy("key").orderBy(F.desc("block")).rowsBetween(*before)
    blocks = rows.groupBy("key", "block").agg(F.min("mark").alias("first")).select(
        "key", "block", F.min("first").over(later_blocks).alias("far")
    )
    near = rows.withColumn("near", F.min("mark").over(in_block))
    return near.join(blocks, ["key", "block"]).select("key", "seq", F.coalesce("near", "far").alias("next"))


def latest_before(events: DataFrame, marks: DataFrame) -> DataFrame:
    """``(key, seq, last)``: for every event the largest earlier ``seq`` of a mark with the same key, or NULL."""
    back = lambda rows: rows.select("key", (-F.col("seq")).alias("seq"))
    return next_after(back(events), back(marks)).select("key", (-F.col("seq")).alias("seq"), (-F.col("next")).alias("last"))


def covered(events: DataFrame, stretches: DataFrame) -> DataFrame:
    """The distinct ``(key, seq)`` of ``events`` that lie inside a stretch ``(key, seq, until)`` of their key.

    An event is covered if the largest ``until`` before it lies after it. This running maximum is handed
    from part to part of the sorted rows, so no task needs all rows of a key.
    """
    rows = events.select("key", "seq", F.lit(None).cast("long").alias("until"), F.lit(True).alias("asked")).distinct().union(
        stretches.select("key", "seq", "until", F.lit(False)))
    rows = sorted_parts(rows, ["key", "seq"])
    before = (Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part", "key").agg(F.max("until").alias("most")).select(
        "_part", "key", F.max("most").over(Window.partitionBy("key").orderBy("_part").rowsBetween(*before)).alias("far"))
    near = F.max("until").over(Window.partitionBy("_part", "key").orderBy("_mono").rowsBetween(*before))
    return rows.withColumn("near", near).join(parts, ["_part", "key"]).where(
        F.col("asked") & (F.greatest("near", "far") > F.col("seq"))).select("key", "seq")


def _follow(moves: DataFrame) -> DataFrame:
    """Resolve chains of moves: ``id, owner`` (final) and ``reach``, the latest time a task that meets the move stays.

    ``moves`` has ``id, owner, jump`` (the next move of its target's tasks) and
    ``reach`` from tasks that meet this move first.
    """
    while True:
        moves = moves.checkpoint()
        if moves.where(F.col("jump").isNotNull()).isEmpty():
            return moves
        ahead = moves.select(F.col("id").alias("jump"), F.col("owner").alias("far"), F.col("jump").alias("beyond"))
        passed = moves.where(F.col("jump").isNotNull()).groupBy(F.col("jump").alias("id")).agg(F.max("reach").alias("passed"))
        moves = moves.join(ahead, "jump", "left").join(passed, "id", "left").select(
            "id",
            F.when(F.col("jump").isNotNull(), F.col("far")).otherwise(F.col("owner")).alias("owner"),
            F.col("beyond").alias("jump"),
            F.greatest("reach", "passed").alias("reach"),
        )


def final_owners(starts: DataFrame, assigned: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Who owns each task after all requests, which moves found a task to move, and when each name owned tasks.

    ``starts`` has one row ``task_id, seq, name`` per task with its first owner,
    ``assigned`` the same columns per request that gives one task to ``name`` (NULL:
    nobody), ``moves`` has ``seq, source, target``. Returns ``(task_id, name)`` for
    the tasks that any request touched, the ``seq`` of every move with effect, and stretches
    ``(name, seq, until)`` that may overlap.
    """
    per_task = assigned.groupBy("task_id").agg(
        F.min("seq").alias("_first"), F.max(F.struct("seq", "name")).alias("_last")
    )
    tasks = starts.join(per_task, "task_id", "left")
    by_task = assigned.select(F.col("task_id").alias("key"), "seq")
    given = assigned.join(
        next_after(by_task, by_task).withColumnRenamed("key", "task_id"), ["task_id", "seq"]
    ).select("name", "seq", F.coalesce("next", F.lit(FOREVER)).alias("until"))
    stays = (
        tasks.select("name", "seq", F.coalesce("_first", F.lit(FOREVER)).alias("until"))
        .union(given).where(F.col("name").isNotNull())
        .groupBy("name", "seq").agg(F.max("until").alias("until"))
    )
    arrivals = stays.select(F.col("name").alias("key"), "seq").union(moves.select("target", "seq"))
    hops = next_after(arrivals, moves.select(F.col("source").alias("key"), "seq")).checkpoint()
    met = stays.join(hops.withColumnRenamed("key", "name"), ["name", "seq"]).groupBy(F.col("next").alias("id")).agg(
        F.max("until").alias("reach")
    )
    links = hops.select(F.col("key").alias("target"), "seq", F.col("next").alias("jump"))
    chains = _follow(
        moves.join(links, ["target", "seq"], "left")
        .select(F.col("seq").alias("id"), F.col("target").alias("owner"), "jump")
        .join(met, "id", "left")
        .select("id", "owner", "jump", F.coalesce("reach", F.lit(START)).alias("reach"))
    )
    last = tasks.select(
        "task_id",
        F.when(F.col("_last").isNotNull(), F.col("_last.name")).otherwise(F.col("name")).alias("name"),
        F.coalesce("_last.seq", "seq").alias("seq"),
        F.col("_last").isNotNull().alias("given"),
    )
    owners = (
        last.join(hops.withColumnRenamed("key", "name"), ["name", "seq"], "left")
        .where(F.col("given") | F.col("next").isNotNull())
        .join(chains.select(F.col("id").alias("next"), "owner"), "next", "left")
        .select("task_id", F.when(F.col("next").isNotNull(), F.col("owner")).otherwise(F.col("name")).alias("name"))
    )
    effective = chains.where(F.col("reach") > F.col("id")).select(F.col("id").alias("seq"), "reach")
    came = stays.union(moves.where("target IS NOT NULL").join(effective, "seq").select("target", "seq", "reach"))
    held = came.join(hops.withColumnRenamed("key", "name"), ["name", "seq"]).select("name", "seq", F.least("until", "next").alias("until"))
    return owners, effective.select("seq"), held


TITLE_EVENTS = ("update", "delete")


def task_lives(tasks: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """When tasks end, and which tasks each selection by title meets.

    ``tasks`` has ``task_id, title, seq`` (of creation). Returns ``(task_id, died)`` and
    ``(task_id, seq)`` for the updates by title. A round handles one change of title by title for
    all tasks; there are as many rounds as one task has such changes in a row.
    """
    events = log.where(F.col("op").isin(*TITLE_EVENTS))
    dies = F.col("op") == "delete"
    own = events.where(F.col("task_id").isNotNull() & (dies | F.col("title").isNotNull())).select(
        "task_id", "seq", "title", dies.alias("dies")).join(tasks.select("task_id", F.col("seq").alias("born")), "task_id").where(
        "seq > born").drop("born").checkpoint()
    by_title = events.where(F.col("task_id").isNull()).select(F.col("title_match").alias("key"), "seq", F.col("title").alias("to"), dies.alias("dies")).checkpoint()
    turns = by_title.where(F.col("dies") | (F.col("to") != F.col("key")))
    named = by_title.select(F.col("key").alias("title")).distinct()

    states = tasks.select("task_id", "seq", "title").union(own.where("NOT dies").select("task_id", "seq", "title")).join(named, "title", "left_semi")
    ids = lambda rows: rows.select(F.col("task_id").alias("key"), "seq")
    states = states.join(next_after(ids(states), ids(own)).withColumnRenamed("key", "task_id"), ["task_id", "seq"]).select(
        "task_id", "title", "seq", F.coalesce("next", F.lit(FOREVER)).alias("until")).checkpoint()
    spans, deaths = [], [own.where("dies").select("task_id", "seq")]
    while not states.isEmpty():
        then = next_after(states.select(F.col("title").alias("key"), "seq"), turns).withColumnRenamed("key", "title")
        met = states.join(then, ["title", "seq"])
        spans.append(met.select("task_id", "title", "seq", F.least("until", "next").alias("until")))
        turned = met.where("next < until").select("task_id", F.col("title").alias("key"), F.col("next").alias("seq"), "until").join(
            turns, ["key", "seq"]).checkpoint()
        deaths.append(turned.where("dies").select("task_id", "seq"))
        states = turned.where("NOT dies").select("task_id", F.col("to").alias("title"), "seq", "until").join(named, "title", "left_semi").checkpoint()
    died = reduce(DataFrame.union, deaths).groupBy("task_id").agg(F.min("seq").alias("died"))
    edits = by_title.where("NOT dies").select(F.col("key").alias("title"), F.col("seq").alias("at"))
    spans = reduce(DataFrame.union, spans) if spans else tasks.select("task_id", "title", "seq", F.lit(0).alias("until")).limit(0)
    hits = spans.join(edits, "title").where("at > seq AND at <= until").select("task_id", F.col("at").alias("seq"))
    return died, hits


def _patched(tasks: DataFrame, log: DataFrame, born: DataFrame, hits: DataFrame, run: RunSettings) -> DataFrame:
    """``tasks`` with the latest value of every field that requests set after the task's creation."""
    edits = log.where(F.col("op").isin("update", "rename", "status", "done", "priority", "deadline"))
    by_id = edits.join(born.select("task_id", F.col("seq").alias("born")), "task_id").where("seq > born").withColumn("_tid", F.col("task_id"))
    by_title = edits.join(hits.withColumnRenamed("task_id", "_tid"), "seq")
    value = {f: F.col(f) for f in ch.UPDATE_FIELDS} | {"status": F.when(F.col("op") == "done", F.lit("DONE")).otherwise(F.col("status"))}
    sets = {"content": ("rename",), "title": (), "priority": ("priority",), "status": ("status", "done"), "due_date": ("deadline",)}
    columns = [c for f, ops in sets.items() for c in (
        value[f].alias(f), (F.col("op").isin("update", *ops) & value[f].isNotNull()).alias(f"_s_{f}"))]
    matches = by_id.select("_tid", "seq", *columns).unionByName(by_title.select("_tid", "seq", *columns))
    return ch.apply_patch(tasks, ch.latest_per_task(matches, ch.UPDATE_FIELDS), ch.UPDATE_FIELDS, run)


class Names:
    """Which user names are known at any time. ``makers`` has ``user, seq, actor`` of every request that may create a name."""

    def __init__(self, log: DataFrame, held: DataFrame, caller: str) -> None:
        self.held, self.caller = held.select(F.col("name").alias("key"), "seq", "until").checkpoint(), caller
        removes = log.where(F.col("op") == "user_remove")
        self.owning = covered(removes.select(F.col("user").alias("key"), "seq"), self.held).checkpoint()
        asked = removes.where(F.col("user") != F.col("actor")).select(F.col("user").alias("key"), "seq")
        forced = log.where((F.col("op") == "user_del") & (F.col("user") != F.col("actor"))).select(F.col("user").alias("key"), "seq")
        self.removed = asked.join(self.owning, ["key", "seq"], "left_anti").union(forced).checkpoint()
        self.prunes = log.where(F.col("op") == "user_prune").select(F.lit(0).alias("key"), "seq").checkpoint()

    def removals(self, makers: DataFrame) -> DataFrame:
        """Every removal that can end a name made by ``makers``: named ones, and prunes that find the user idle."""
        if self.prunes.isEmpty():
            return self.removed
        # A user's idle time begins when it is created or loses its last task; the next prune counts.
        begins = makers.select(F.col("user").alias("key"), "seq").union(self.held.select("key", F.col("until"))).where(
            (F.col("key") != F.lit(self.caller)) & (F.col("seq") < FOREVER)).distinct()
        then = next_after(begins.select(F.lit(0).alias("key"), "seq").distinct(), self.prunes).select("seq", "next").where("next IS NOT NULL")
        pruned = begins.join(then, "seq").select("key", F.col("next").alias("seq")).distinct()
        return self.removed.union(pruned.join(covered(pruned, self.held), ["key", "seq"], "left_anti"))

    @staticmethod
    def known(asked: DataFrame, makers: DataFrame, removals: DataFrame) -> DataFrame:
        """The distinct ``(key, seq)`` of ``asked`` whose name is known just before ``seq``."""
        made = latest_before(asked, makers.select(F.col("user").alias("key"), "seq")).withColumnRenamed("last", "made")
        gone = latest_before(asked, removals).withColumnRenamed("last", "gone")
        return made.join(gone, ["key", "seq"]).where("made IS NOT NULL AND (gone IS NULL OR gone < made)").select("key", "seq")


def _user_or_actor() -> Column:
    return F.when(is_blank("user"), F.col("actor")).otherwise(F.col("user"))


def apply_log(ws: Workspace, log: DataFrame, run: RunSettings) -> ch.ChangeOutcome:
    """Apply well-formed requests, each ``seq`` once, in ``seq`` order."""
    checkpoint_root(ws.spark)
    before, unassign = ws["users"], F.coalesce(F.col("unassign"), F.lit(False))
    made = ch.create_tasks(ws, log, run)
    created = made.extra["created"].join(log.select("seq", _user_or_actor().alias("owner")), "seq").checkpoint()
    tasks = made.workspace["tasks"]

    born = tasks.select(F.col("id").alias("task_id"), "title", "user_id").join(
        created.select(F.col("id").alias("task_id"), "seq", "owner"), "task_id", "left").withColumn("seq", F.coalesce("seq", F.lit(START))).checkpoint()
    died, hits = task_lives(born.select("task_id", "title", "seq"), log)
    died = died.checkpoint()
    lives = born.select("task_id", F.col("seq").alias("born")).join(died, "task_id", "left")
    on_tasks = log.where(F.col("op").isin("reassign", "tag")).join(lives, "task_id", "left").withColumn(
        "_ok", F.coalesce((F.col("born") < F.col("seq")) & (F.col("died").isNull() | (F.col("died") > F.col("seq"))), F.lit(False))).checkpoint()

    # Owners. A forced deletion moves the user's tasks to a name of its own that nobody else can have.
    left_behind = F.concat(F.lit("\0"), F.col("seq").cast("string"))
    names = before.groupBy(F.col("id").alias("user_id")).agg(F.min("user").alias("name"))
    starts = born.join(names, "user_id", "left").select("task_id", "seq", F.coalesce("owner", "name").alias("name"))
    given = on_tasks.where(F.col("_ok") & (F.col("op") == "reassign")).select("task_id", "seq", F.when(~unassign, F.col("user")).alias("name"), "actor")
    move_all, forced = log.where(F.col("op") == "reassign_all"), log.where((F.col("op") == "user_del") & (F.col("user") != F.col("actor")))
    moves = move_all.select("seq", F.col("user").alias("source"), F.when(~unassign, F.col("to_user")).alias("target")).union(
        forced.select("seq", "user", left_behind))
    ends = died.select("task_id", F.col("died").alias("seq"), F.lit(None).cast("string").alias("name"))
    owners, effective, held = final_owners(starts, given.drop("actor").union(ends), moves)

    # Names. An accepted subscription creates its actor, which may let later requests subscribe that user.
    subscriptions = log.where(F.col("op").isin("subscribe", "unsubscribe")).withColumn("_who", _user_or_actor()).checkpoint()
    subscribes = subscriptions.where("op = 'subscribe'")
    base = (
        before.select("user", F.lit(START).alias("seq"), F.lit(None).cast("string").alias("actor"))
        .union(created.join(log, "seq").select("owner", "seq", "actor"))
        .union(log.where(F.col("op") == "user_add").select("user", "seq", "actor"))
        .union(given.select("name", "seq", "actor"))
        .union(move_all.join(effective, "seq", "left_semi").where(~unassign).select("to_user", "seq", "actor"))
        .where(F.col("user").isNotNull()).distinct().checkpoint()
    )
    timeline, accepted, n = Names(log, held, run.actor), subscribes.where("_who = actor").select("seq").checkpoint(), -1
    while n != (n := accepted.count()):
        makers = base.union(subscribes.join(accepted, "seq", "left_semi").select("actor", "seq", "actor")).checkpoint()
        removals = timeline.removals(makers).distinct().checkpoint()
        who = subscribes.select(F.col("_who").alias("key"), "seq")
        accepted = timeline.known(who, makers, removals).select("seq").union(subscribes.where("_who = actor").select("seq")).distinct().checkpoint()
    named = log.where(F.col("op").isin("user_add", "reassign_all", "user_remove", "user_del")).select(F.col("user").alias("key"), "seq")
    asked = named.union(subscriptions.select("_who", "seq")).union(makers.where(F.col("seq") > START).select("user", "seq"))
    known = timeline.known(asked.distinct(), makers, removals).withColumnRenamed("key", "_who").withColumn("_known", F.lit(True)).checkpoint()

    # Users. A name created while it is unknown is a new user.
    above = max_id((before, "id"), (ws["tasks"], "user_id"), (ws["user_topics"], "user_id"))
    fresh = makers.where(F.col("seq") > START).groupBy(F.col("user").alias("_who"), "seq").agg(F.min("actor").alias("actor")).join(
        known, ["_who", "seq"], "left_anti")
    fresh = append_with_ids(fresh, ["seq", "_who"], above).checkpoint()
    gone = removals.groupBy(F.col("key").alias("user")).agg(F.max("seq").alias("gone")).checkpoint()
    stayed = fresh.withColumnRenamed("_who", "user").join(gone, "user", "left").where("gone IS NULL OR gone < seq").select(
        "id", "user", ntz_literal(run.as_of).alias("created_at"), F.col("actor").alias("created_by"))
    users = before.join(gone.select("user"), "user", "left_anti").select(*before.columns).unionByName(stayed)
    people = smallest_id_by_name(before, "user", "uid").select(F.col("user").alias("key"), F.lit(START).alias("seq"), "uid").union(
        fresh.select("_who", "seq", "id")).checkpoint()

    def person(rows: DataFrame, name: str, time: str) -> DataFrame:
        """``rows`` with the id (``uid``) and first ``seq`` (``since``) of the user who has ``name`` right after ``time``."""
        asked = rows.where(F.col(name).isNotNull()).select(F.col(name).alias("key"), (F.col(time) + 1).alias("seq")).distinct()
        found = latest_before(asked, people).select("key", "seq", F.col("last").alias("since")).join(
            people.withColumnRenamed("seq", "since"), ["key", "since"]).select(F.col("key").alias(name), (F.col("seq") - 1).alias(time), "since", "uid")
        return rows.join(found, [name, time], "left")

    # Tasks.
    cut = forced.select(left_behind.alias("name"), F.col("user").alias("_user"), F.col("seq").alias("_cut"))
    touched = owners.union(starts.join(created.select(F.col("id").alias("task_id")), "task_id", "left_semi").join(
        owners.select("task_id"), "task_id", "left_anti").select("task_id", "name"))
    touched = touched.join(cut, "name", "left").select("task_id", F.coalesce("_user", "name").alias("name"), F.coalesce(
        F.col("_cut") - 1, F.lit(FOREVER - 1)).alias("time"), F.col("_cut").isNotNull().alias("behind"))
    patch = person(touched, "name", "time").join(born.select("task_id", "user_id").join(names.withColumnRenamed("name", "_had"), "user_id", "left"), "task_id")
    same = F.col("behind") & (F.col("since") == START) & F.col("_had").eqNullSafe(F.col("name"))  # keeps its id among users of equal name
    patch = patch.select(F.col("task_id").alias("_pid"), F.when(same, F.col("user_id")).otherwise(F.col("uid")).alias("_v_user_id"),
                         F.lit(True).alias("_set_user_id")).where(~F.coalesce(same, F.lit(False)))
    dead = died.select("task_id")
    kept = ch.apply_patch(_patched(tasks, log, born, hits, run), patch, ["user_id"], run)
    kept = kept.join(dead, kept["id"] == dead["task_id"], "left_anti")

    # Topics, links and subscriptions.
    tagged = on_tasks.where(F.col("_ok") & (F.col("op") == "tag"))
    judged = subscriptions.join(known, ["_who", "seq"], "left").withColumn(
        "_known", F.coalesce("_known", F.lit(False)) | ((F.col("op") == "subscribe") & (F.col("_who") == F.col("actor"))))
    topic_since = (
        ws["topics"].select("topic", F.lit(START).alias("seq"))
        .union(tagged.select("topic", "seq")).union(judged.where("op = 'subscribe' AND _known").select("topic", "seq"))
        .groupBy("topic").agg(F.min("seq").alias("_topic_since"))
    )
    judged = judged.join(topic_since, "topic", "left").withColumn(
        "_topic_known", (F.col("op") == "subscribe") | F.coalesce(F.col("_topic_since") < F.col("seq"), F.lit(False))).checkpoint()
    agreed = judged.where(F.col("_known") & F.col("_topic_known"))
    new_names = tagged.select("topic").union(agreed.where("op = 'subscribe'").select("topic"))
    topics = register_topics(ws["topics"], new_names, run.as_of, ws["task_topics"], ws["user_topics"]).checkpoint()
    topic_ids = smallest_id_by_name(topics, "topic", "topic_id")
    links = ws["task_topics"].join(tagged.join(topic_ids, "topic").select("task_id", "topic_id").distinct().join(
        ws["task_topics"], ["task_id", "topic_id"], "left_anti").withColumn("_new", F.lit(True)), ["task_id", "topic_id"], "full").drop("_new")
    user_topics = _subscriptions(ws["user_topics"], person(agreed, "_who", "seq"), before, topics, run)

    reason = lambda rows, text: rows.withColumn("reason", F.lit(text)).select(*log.columns, "reason")
    about = log.where(F.col("op").isin("user_add", "reassign_all", "user_remove", "user_del")).join(
        known, (F.col("user") == known["_who"]) & (log["seq"] == known["seq"]), "left").drop(known["seq"], known["_who"])
    op, unknown = F.col("op"), F.col("_known").isNull()
    owning = timeline.owning.select(F.col("seq").alias("_owning"))
    about = about.join(owning, F.col("seq") == F.col("_owning"), "left").withColumn("reason", (
        F.when(op == "user_add", F.when(~unknown, F.lit("exists"))).when(unknown, F.lit("unknown user"))
        .when(op == "reassign_all", None).when(F.col("_owning").isNotNull(), F.lit("owns tasks"))
        .when(F.col("user") == F.col("actor"), F.lit("is caller"))))
    rejected = reduce(DataFrame.union, [
        made.rejected.select(*log.columns, "reason"), reason(on_tasks.where("NOT _ok"), "unknown task"),
        reason(judged.where("NOT _known"), "unknown user"), reason(judged.where("_known AND NOT _topic_known"), "unknown topic"),
        about.where("reason IS NOT NULL").select(*log.columns, "reason")])
    living = lambda table: table.join(dead, "task_id", "left_anti").select(*table.columns)
    out = made.workspace.replace(tasks=kept, users=users, topics=topics, user_topics=user_topics, task_topics=living(links).select("task_id", "topic_id"),
                                 project_tasks=living(ws["project_tasks"]))
    return ch.ChangeOutcome(out, rejected)


def _subscriptions(user_topics: DataFrame, agreed: DataFrame, before: DataFrame, topics: DataFrame, run: RunSettings) -> DataFrame:
    """The subscriptions after all accepted requests; one never cancelled keeps its first time.

    ``agreed`` tells each request's user by ``uid`` and ``since``; a user from before the log may have several ids.
    """
    pairs = agreed.groupBy("_who", "since", "uid", "topic").agg(
        F.max_by("op", "seq").alias("last"), F.max(F.col("op") == "unsubscribe").alias("left"))
    every_id = before.select(F.col("user").alias("_who"), F.lit(START).alias("since"), F.col("id").alias("_id"))
    gone = pairs.where("left").join(every_id, ["_who", "since"], "left").join(topics.select("topic", F.col("id").alias("topic_id")), "topic").select(
        F.coalesce("_id", "uid").alias("user_id"), "topic_id").distinct()
    kept = user_topics.join(gone, ["user_id", "topic_id"], "left_anti")
    new = pairs.where("last = 'subscribe'").join(smallest_id_by_name(topics, "topic", "topic_id"), "topic").select(
        F.col("uid").alias("user_id"), "topic_id").distinct().join(kept, ["user_id", "topic_id"], "left_anti")
    return kept.unionByName(new.withColumn("subscribed_at", ntz_literal(run.as_of)))
