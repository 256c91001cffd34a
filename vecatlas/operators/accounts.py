"""Account, billing and map registry tables of a map service.

Plan events arrive as nested webhook payloads; builds consume a monthly row
and map allowance; the map registry is an append-only log. Everything here is
a table job over all accounts at once:

* ``classify_plan_events`` validates subscription updates and derives tier,
  period end, renewal flag and tier switch (stateless, row by row).
* ``account_state`` replays builds and plan events per account. A renewal or
  downgrade zeroes the counters, so the counters are the builds after the
  account's last reset: two aggregations and one join, no per-account sort.
* ``audit_builds`` needs the allowance just before every request. It uses
  two-level prefix sums (within an account-day, then over an account's day
  totals), so an account with a large share of all builds is split by day
  instead of being sorted in one task.
* ``map_registry`` and ``expired_maps`` read the registry log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_small

FREE_PRICE = "price_0FreeTierMonthly"
PRO_PRICE = "price_0ProTierMonthly"
UPDATE_KIND = "customer.subscription.updated"

# Monthly allowance per plan: rows and maps; any plan other than free gets the pro limits.
FREE_LIMITS = (250_000, 10)
PRO_LIMITS = (40_000_000, 100)

# Billing events sort before builds at equal times.
BILLING_FIRST, BUILD_SECOND = 0, 1


def classify_plan_events(events: DataFrame, free_price: str = FREE_PRICE,
                         pro_price: str = PRO_PRICE, kind: str | None = UPDATE_KIND,
                         dedupe: bool = True) -> DataFrame:
    """One row per distinct subscription update event with its derived fields.

    Returns ``event_id, ts, customer, error, tier, period_end, renewal, switch``.
    ``error`` is ``'malformed'`` when the object, customer, items or first item
    is missing; the derived fields are then null. ``dedupe=False`` keeps
    redelivered copies (for consumers whose result a copy cannot change).
    """
    if kind is not None:
        events = events.where(F.col("kind") == kind)
    if dedupe:
        events = events.dropDuplicates(["event_id"])
    obj = F.col("data.object")
    items = obj["items"]["data"]
    first = F.get(items, 0)
    prev = F.col("data.previous_attributes")
    prev_items = prev["items"]["data"]
    malformed = (obj.isNull() | obj["customer"].isNull() | obj["items"].isNull()
                 | items.isNull() | first.isNull())

    def continues(p: Column, i: Column) -> Column:
        new = F.get(items, i)
        ok = ((new["current_period_start"] == p["current_period_end"])
              & (new["current_period_start"] > p["current_period_start"]))
        return F.coalesce(ok, F.lit(False))

    chained = F.when(prev_items.isNull(), F.lit(True)).otherwise(
        F.forall(F.transform(prev_items, continues), lambda b: b))
    renewal = prev["latest_invoice"].isNotNull() & chained
    old_price, new_price = F.get(prev_items, 0)["price"]["id"], first["price"]["id"]
    switch = (F.when((old_price == free_price) & (new_price == pro_price), "free_to_pro")
              .when((old_price == pro_price) & (new_price == free_price), "pro_to_free")
              .otherwise("none"))
    ok = ~malformed

    def unless_bad(c: Column) -> Column:
        return F.when(ok, c)

    return events.select(
        "event_id", "ts", obj["customer"].alias("customer"),
        F.when(malformed, F.lit("malformed")).alias("error"),
        unless_bad(F.when(new_price == free_price, "free").otherwise("pro")).alias("tier"),
        unless_bad(F.timestamp_seconds(first["current_period_end"])).alias("period_end"),
        unless_bad(F.coalesce(renewal, F.lit(False))).alias("renewal"),
        unless_bad(switch).alias("switch"))


def quarantine_plan_events(classified: DataFrame, path: str) -> None:
    """Write the malformed events of :func:`classify_plan_events` to their own table for inspection."""
    classified.where(F.col("error").isNotNull()).select("event_id", "ts", "customer", "error").write.mode(
        "overwrite").parquet(path)


def append_accounts(fresh: DataFrame, path: str) -> None:
    """Append the rows of :func:`new_accounts` to the accounts table at ``path``.

    The keys follow from the sign-in id, so an append that is repeated after a
    failure writes the same accounts. The first period ends a month after the start.
    """
    digest = F.sha2("auth_id", 256)
    parts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    fresh.select(
        F.concat_ws("-", *parts).alias("user_id"), "auth_id",
        F.concat(F.lit("cust_"), F.substring(digest, 33, 14)).alias("billing_id"),
        F.lit(None).cast("string").alias("active_db"), "plan", "monthly_projected_rows", "monthly_projections",
        (F.col("first_seen") + F.expr("interval 1 month")).alias("subscription_period_end"),
        F.col("first_seen").alias("created_at")).write.mode("append").parquet(path)


def new_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts for sign-in ids first seen in ``user.created`` events.

    One row per distinct id that is not already an ``auth_id``; ``first_seen``
    is its earliest creation event. New accounts start on the free plan.
    """
    created = (events.where((F.col("type") == "user.created") & F.col("data.user.id").isNotNull())
               .groupBy(F.col("data.user.id").alias("auth_id"))
               .agg(F.min("ts").alias("first_seen")))
    known = accounts.select("auth_id")
    return created.join(known, "auth_id", "left_anti").select(*new_account_columns())


def new_account_columns() -> list[Column]:
    return ["auth_id", "first_seen", F.lit("free").alias("plan"),
            F.lit(0).cast("bigint").alias("monthly_projected_rows"),
            F.lit(0).cast("int").alias("monthly_projections")]


def _effects(plan_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Plan events that change an account: ``user_id, ts, event_id, tier, period_end, reset``.

    A renewal or a pro-to-free switch resets the counters; a free-to-pro
    switch changes the plan only. Other valid events change nothing.
    """
    valid = plan_events.where(F.col("error").isNull()
                              & (F.col("renewal") | F.col("switch").isin("pro_to_free", "free_to_pro")))
    owners = accounts.select(F.col("billing_id").alias("customer"), "user_id")
    matched = join_small(valid, owners, "customer")
    reset = F.col("renewal") | (F.col("switch") == "pro_to_free")
    return matched.select("user_id", "ts", "event_id", "tier", "period_end", reset.alias("reset"))


def _build_rows(builds: DataFrame) -> Column:
    return F.coalesce(F.col("actual_rows"), F.col("estimated_rows"))


def account_state(accounts: DataFrame, builds: DataFrame, plan_events: DataFrame) -> DataFrame:
    """Plan, period end and usage counters of every account after all events.

    ``plan_events`` is the output of :func:`classify_plan_events`. Each account
    starts free with zero counters; the plan comes from its last plan change
    and the counters count the builds after its last reset (a build at the
    same instant as a reset comes after it).
    """
    effects = _effects(plan_events, accounts)
    order = F.struct("ts", "event_id")
    last = effects.groupBy("user_id").agg(
        F.max_by(F.struct("tier", "period_end"), order).alias("plan_change"),
        F.max(F.when(F.col("reset"), order)).alias("last_reset"))
    b = builds.select("user_id", F.col("requested_at").alias("ts"), "request_id",
                      _build_rows(builds).alias("rows"))
    # Builds meet the per-account table (one row per account) and are summed
    # after the filter, so the shuffle carries one partial sum per account.
    after = join_small(b, last.select("user_id", "last_reset"), "user_id", how="left")
    counted = after.where(F.col("last_reset").isNull() | (F.col("ts") >= F.col("last_reset.ts")))
    usage = counted.groupBy("user_id").agg(F.sum("rows").alias("rows"), F.count("*").alias("maps"))
    out = (accounts.select("user_id").join(last, "user_id", "left").join(usage, "user_id", "left"))
    return out.select(
        "user_id",
        F.coalesce(F.col("plan_change.tier"), F.lit("free")).alias("plan"),
        F.col("plan_change.period_end").alias("subscription_period_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("monthly_projected_rows"),
        F.coalesce(F.col("maps"), F.lit(0)).cast("int").alias("monthly_projections"))


def _limits(plan: Column) -> tuple[Column, Column]:
    free = plan == "free"
    rows = F.when(free, F.lit(FREE_LIMITS[0])).otherwise(F.lit(PRO_LIMITS[0])).cast("bigint")
    maps = F.when(free, F.lit(FREE_LIMITS[1])).otherwise(F.lit(PRO_LIMITS[1])).cast("int")
    return rows, maps


def usage_report(accounts: DataFrame) -> DataFrame:
    """Rows and maps left and percent used for every account (may be negative)."""
    rows_limit, maps_limit = _limits(F.col("plan"))
    used_rows, used_maps = F.col("monthly_projected_rows"), F.col("monthly_projections")
    return accounts.select(
        "user_id", "plan",
        (rows_limit - used_rows).cast("bigint").alias("rows_left"),
        (maps_limit - used_maps).cast("int").alias("maps_left"),
        (F.lit(100.0) * used_rows / rows_limit).alias("rows_pct"),
        (F.lit(100.0) * used_maps / maps_limit).alias("maps_pct"))


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("bigint")


def _with_state_before(events: DataFrame, order: list[str]) -> DataFrame:
    """Add ``used_rows, used_maps, plan_before``: each account's state just before every event.

    Events are summed up by account and day: what the day added, what was used
    since its last reset, and its last plan. Such summaries add up to the state at
    the start of each day, so no task sorts more than the events of one day of an
    account, or one row for each of an account's days.
    """
    amounts = ["rows", "maps"]
    day = ["user_id", "_day"]
    before = Window.partitionBy(*day).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # A reset adds nothing itself, so the sum before it is what it takes off all later sums.
    at_reset = F.when(F.col("reset"), F.struct(*[F.col(f"_{a}").alias(a) for a in amounts]))
    events = (events.withColumns({f"_{a}": F.coalesce(F.sum(a).over(before), F.lit(0)) for a in amounts})
              .withColumn("_mark", at_reset)
              .withColumns({"_reset": F.last("_mark", ignorenulls=True).over(before),
                            "_plan": F.last("tier", ignorenulls=True).over(before)})
              .checkpoint(eager=True))
    place = F.struct(*order)
    days = events.groupBy(*day).agg(
        *[F.sum(a).alias(a) for a in amounts],
        F.max_by("_mark", F.when(F.col("reset"), place)).alias("mark"),
        F.max_by("tier", F.when(F.col("tier").isNotNull(), place)).alias("tier"))
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"_{a}": F.coalesce(F.sum(a).over(earlier), F.lit(0)) for a in amounts}
    mark = F.when(F.col("mark").isNotNull(), F.struct(*[(F.col(f"_{a}") + F.col(f"mark.{a}")).alias(a) for a in amounts]))
    days = days.withColumns(sums).withColumn("_mark", mark).withColumn(
        "_reset", F.last("_mark", ignorenulls=True).over(earlier))
    starts = days.select(*day, F.last("tier", ignorenulls=True).over(earlier).alias("start_plan"),
                         *[(F.col(f"_{a}") - F.coalesce(F.col(f"_reset.{a}"), F.lit(0))).alias(f"start_{a}") for a in amounts])
    used = {f"used_{a}": F.col(f"_{a}") + F.when(F.col("_reset").isNotNull(), -F.col(f"_reset.{a}"))
            .otherwise(F.col(f"start_{a}")) for a in amounts}
    return (events.join(starts, day).withColumns(used).withColumn("plan_before", F.coalesce("_plan", "start_plan"))
            .drop("_rows", "_maps", "_mark", "_reset", "_plan", "start_plan", "start_rows", "start_maps"))


def audit_builds(accounts: DataFrame, builds: DataFrame, plan_events: DataFrame) -> DataFrame:
    """Per build request: the allowance just before it and the refusal flags.

    The replay is that of :func:`account_state`. Returns ``request_id, user_id,
    rows_left_before, maps_left_before, reused_title, no_maps_left,
    too_many_rows, row_correction``.
    """
    effects = _effects(plan_events, accounts)
    request = F.struct("request_id", "title", "outcome", "estimated_rows", "actual_rows")
    stream = builds.select(
        "user_id", F.col("requested_at").alias("ts"), F.lit(BUILD_SECOND).alias("_kind"),
        F.col("request_id").alias("_id"), _build_rows(builds).cast("bigint").alias("rows"),
        F.lit(1).cast("bigint").alias("maps"), F.lit(None).cast("string").alias("tier"), F.lit(False).alias("reset"),
        request.alias("request")).unionByName(effects.select(
            "user_id", "ts", F.lit(BILLING_FIRST).alias("_kind"), F.col("event_id").alias("_id"),
            F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("maps"), "tier", "reset"),
        allowMissingColumns=True)
    known = _with_state_before(stream.withColumn("_day", _day(F.col("ts"))), ["ts", "_kind", "_id"])
    rows_limit, maps_limit = _limits(F.coalesce(F.col("plan_before"), F.lit("free")))
    state = known.where(F.col("_kind") == BUILD_SECOND).select(
        "user_id", "ts", "request.*", (rows_limit - F.col("used_rows")).cast("bigint").alias("rows_left_before"),
        (maps_limit - F.col("used_maps")).cast("int").alias("maps_left_before"))
    return (state.join(reused_titles(state), "request_id", "left")
            .select("request_id", "user_id", "rows_left_before", "maps_left_before",
                    F.coalesce("reused_title", F.lit(False)).alias("reused_title"),
                    (F.col("maps_left_before") <= 0).alias("no_maps_left"),
                    ((F.col("rows_left_before") - F.col("estimated_rows")) < 0).alias("too_many_rows"),
                    F.coalesce(F.col("actual_rows") - F.col("estimated_rows"), F.lit(0))
                    .cast("bigint").alias("row_correction")))


def reused_titles(builds: DataFrame) -> DataFrame:
    """Requests whose title an earlier live request of the same user used.

    Grouped by (user, title), so the work splits by title as well as by user:
    a request is flagged when the first live request of its title is earlier.
    """
    first_live = (builds.where(F.col("outcome") == "live")
                  .groupBy("user_id", "title")
                  .agg(F.min(F.struct("ts", "request_id")).alias("first_live")))
    joined = builds.select("user_id", "title", "ts", "request_id").join(
        first_live, ["user_id", "title"])
    earlier = F.struct("ts", "request_id") > F.col("first_live")
    return joined.select("request_id", earlier.alias("reused_title"))


def map_registry(log: DataFrame, live_only: bool = False) -> DataFrame:
    """Current name, status and size of each map from the registry log.

    The current row of a map has the latest ``logged_at`` (ties to the larger
    ``log_id``); replayed rows are exact copies and change nothing. Deleted
    maps are left out; ``live_only`` keeps only live ones.
    """
    current = log.groupBy("projection_id").agg(
        F.max_by(F.struct("database_id", "display_name", "status", "number_points"),
                 F.struct("logged_at", "log_id")).alias("cur"),
        F.min("logged_at").alias("created_at"))
    out = current.select("projection_id", "cur.database_id", "cur.display_name", "cur.status",
                         "cur.number_points", "created_at")
    out = out.where(F.col("status") != "deleted")
    if live_only:
        out = out.where(F.col("status") == "live")
    return out


def expired_maps(registry: DataFrame, databases: DataFrame, accounts: DataFrame,
                 signups: DataFrame, plan_events: DataFrame) -> DataFrame:
    """Maps that must go: owner deleted, or a pro-to-free switch after creation.

    Lists ``projection_id, database_id, user_id, reason`` and deletes nothing.
    Maps whose database has no owner account are not listed.
    """
    owners = (databases.select("database_id", "user_id")
              .join(accounts.select("user_id", "auth_id", "billing_id"), "user_id"))
    maps = registry.select("projection_id", "database_id", "created_at").join(owners, "database_id")
    deleted = (signups.where((F.col("type") == "user.deleted") & F.col("data.user.id").isNotNull())
               .select(F.col("data.user.id").alias("auth_id")).distinct())
    downgrades = (plan_events.where(F.col("error").isNull() & (F.col("switch") == "pro_to_free"))
                  .groupBy(F.col("customer").alias("billing_id"))
                  .agg(F.max("ts").alias("last_downgrade")))
    flagged = (maps.join(deleted.withColumn("_deleted", F.lit(True)), "auth_id", "left")
               .join(downgrades, "billing_id", "left"))
    reason = (F.when(F.col("_deleted"), "user_deleted")
              .when(F.col("last_downgrade") > F.col("created_at"), "downgrade"))
    return (flagged.select("projection_id", "database_id", "user_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def status_stages(log: DataFrame) -> DataFrame:
    """Stages of every map: ``projection_id, position, status, started_at, ended_at, seconds``.

    Rows of ``log`` with an equal ``log_id`` are copies. A map's rows count in the
    order of ``logged_at``; neighbours with the same status, such as renames, are
    one stage. The last stage has no end.
    """
    rows = log.select("log_id", "projection_id", "status", "logged_at").dropDuplicates(["log_id"])
    in_order = Window.partitionBy("projection_id").orderBy("logged_at", "log_id")
    before = F.lag(F.struct("status")).over(in_order)
    begins = rows.withColumn("_new", ~before.eqNullSafe(F.struct("status"))).where("_new")
    return begins.select(
        "projection_id", F.row_number().over(in_order).alias("position"), "status", F.col("logged_at").alias("started_at"),
        F.lead("logged_at").over(in_order).alias("ended_at")).withColumn(
        "seconds", (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6))
