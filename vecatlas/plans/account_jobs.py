"""Account, billing and map registry jobs over a folder of tables.

Each job takes ``(spark, folder)`` and returns a DataFrame; the reference SQL
below (DuckDB dialect, tables registered as views) states what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import accounts as A
from ..session import prepare, work_path
from ..sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, name)


def classify_plan_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription updates with tier, period end, renewal flag and tier switch; malformed ones are set apart."""
    classified = A.classify_plan_events(_t(spark, folder, "billing_events"))
    A.quarantine_plan_events(classified, f"{work_path(spark, 'plan-events')}/quarantine")
    return classified


def new_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """New free accounts for sign-in ids not yet known, appended to a copy of the accounts table."""
    accounts = _t(spark, folder, "accounts")
    fresh = A.new_accounts(_t(spark, folder, "signup_events"), accounts).checkpoint(eager=True)
    table = work_path(spark, "accounts")
    accounts.write.parquet(table)
    A.append_accounts(fresh, table)
    return fresh


def _replay_inputs(spark, folder):
    accounts = _t(spark, folder, "accounts")
    builds = _t(spark, folder, "build_requests")
    plan = A.classify_plan_events(_t(spark, folder, "billing_events"))
    return accounts, builds, plan


def account_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plan and usage counters of every account after replaying builds and plan events."""
    return A.account_state(*_replay_inputs(spark, folder))


def usage_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining rows and maps and percent used for every account."""
    return A.usage_report(_t(spark, folder, "accounts"))


def audit_builds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allowance before each build request, refusal flags and usage correction."""
    return A.audit_builds(*_replay_inputs(spark, folder))


def map_registry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current name, status and size of every map that is not deleted."""
    return A.map_registry(_t(spark, folder, "map_status_log"))


def registry_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stages of every map, such as from creating to live, with the time spent in each."""
    return A.status_stages(_t(spark, folder, "map_status_log"))


def expired_maps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Maps to remove because the owner was deleted or downgraded after creation."""
    registry = A.map_registry(_t(spark, folder, "map_status_log"))
    plan = A.classify_plan_events(_t(spark, folder, "billing_events"))
    return A.expired_maps(registry, _t(spark, folder, "linked_databases"),
                          _t(spark, folder, "accounts"), _t(spark, folder, "signup_events"), plan)


# Reference SQL (DuckDB dialect).

_CLASSIFY = """
classified as (
  select event_id, ts, customer,
         case when bad then 'malformed' end as error,
         case when not bad then case when items[1].price.id = 'price_0FreeTierMonthly'
                                     then 'free' else 'pro' end end as tier,
         case when not bad then to_timestamp(items[1].current_period_end) end as period_end,
         case when not bad then coalesce(prev.latest_invoice is not null and (pitems is null or coalesce(
           list_bool_and(list_transform(range(1, len(pitems) + 1), lambda i: coalesce(
             items[i].current_period_start = pitems[i].current_period_end
             and items[i].current_period_start > pitems[i].current_period_start, false))), true)),
           false) end as renewal,
         case when not bad then
           case when pitems[1].price.id = 'price_0FreeTierMonthly'
                 and items[1].price.id = 'price_0ProTierMonthly' then 'free_to_pro'
                when pitems[1].price.id = 'price_0ProTierMonthly'
                 and items[1].price.id = 'price_0FreeTierMonthly' then 'pro_to_free'
                else 'none' end end as switch
  from (select *, (obj is null or customer is null or obj.items is null or items is null
                   or items[1] is null) as bad
        from (select event_id, ts, data.object as obj, data.object.customer as customer,
                     data.object.items.data as items, data.previous_attributes as prev,
                     data.previous_attributes.items.data as pitems
              from (select distinct on (event_id) * from billing_events
                    where kind = 'customer.subscription.updated'))))"""

CLASSIFY_PLAN_EVENTS_SQL = f"with {_CLASSIFY} select * from classified"

NEW_ACCOUNTS_SQL = """
select data.user.id as auth_id, min(ts) as first_seen, 'free' as plan,
       0::bigint as monthly_projected_rows, 0::integer as monthly_projections
from signup_events
where type = 'user.created' and data.user.id is not null
  and data.user.id not in (select auth_id from accounts)
group by data.user.id
"""

_EVENTS = f"""{_CLASSIFY},
effects as (
  select a.user_id, c.ts, c.event_id, c.tier, c.period_end,
         (c.renewal or c.switch = 'pro_to_free') as reset
  from classified c join accounts a on a.billing_id = c.customer
  where c.error is null and (c.renewal or c.switch in ('pro_to_free', 'free_to_pro'))),
ev as (
  select user_id, ts, 0 as kind, event_id as id, 0::bigint as rows, 0::bigint as maps,
         reset, true as plan_change, tier, period_end from effects
  union all
  select user_id, requested_at, 1, request_id, coalesce(actual_rows, estimated_rows), 1,
         false, false, null, null from build_requests)"""

ACCOUNT_STATE_SQL = f"""
with {_EVENTS},
epochs as (
  select *, sum(case when reset then 1 else 0 end)
              over (partition by user_id order by ts, kind, id rows unbounded preceding) as epoch
  from ev),
usage as (
  select user_id, sum(rows) as rows, sum(maps) as maps from epochs e
  where epoch = (select max(epoch) from epochs x where x.user_id = e.user_id)
  group by user_id),
plans as (
  select user_id, tier, period_end from effects
  qualify row_number() over (partition by user_id order by ts desc, event_id desc) = 1)
select a.user_id, coalesce(p.tier, 'free') as plan, p.period_end as subscription_period_end,
       coalesce(u.rows, 0)::bigint as monthly_projected_rows,
       coalesce(u.maps, 0)::integer as monthly_projections
from accounts a left join plans p on p.user_id = a.user_id left join usage u on u.user_id = a.user_id
"""

USAGE_REPORT_SQL = """
select user_id, plan,
       (case when plan = 'free' then 250000 else 40000000 end - monthly_projected_rows)::bigint
         as rows_left,
       (case when plan = 'free' then 10 else 100 end - monthly_projections)::integer as maps_left,
       100.0 * monthly_projected_rows / case when plan = 'free' then 250000 else 40000000 end
         as rows_pct,
       100.0 * monthly_projections / case when plan = 'free' then 10 else 100 end as maps_pct
from accounts
"""

AUDIT_BUILDS_SQL = f"""
with {_EVENTS},
r0 as (
  select *,
         coalesce(sum(rows) over w, 0) as before_rows,
         coalesce(sum(maps) over w, 0) as before_maps
  from ev
  window w as (partition by user_id order by ts, kind, id
               rows between unbounded preceding and 1 preceding)),
r as (
  select *,
         last_value(case when reset then {{'rows': before_rows, 'maps': before_maps}} end ignore nulls)
           over w as last_reset,
         last_value(case when plan_change then tier end ignore nulls) over w as plan_before
  from r0
  window w as (partition by user_id order by ts, kind, id
               rows between unbounded preceding and 1 preceding)),
s as (
  select id as request_id, user_id,
         (case when coalesce(plan_before, 'free') = 'free' then 250000 else 40000000 end
          - (before_rows - coalesce(last_reset.rows, 0)))::bigint as rows_left_before,
         (case when coalesce(plan_before, 'free') = 'free' then 10 else 100 end
          - (before_maps - coalesce(last_reset.maps, 0)))::integer as maps_left_before
  from r where kind = 1)
select s.request_id, s.user_id, s.rows_left_before, s.maps_left_before,
       exists (select 1 from build_requests p
               where p.user_id = b.user_id and p.title = b.title and p.outcome = 'live'
                 and (p.requested_at < b.requested_at
                      or (p.requested_at = b.requested_at and p.request_id < b.request_id)))
         as reused_title,
       s.maps_left_before <= 0 as no_maps_left,
       s.rows_left_before - b.estimated_rows < 0 as too_many_rows,
       coalesce(b.actual_rows - b.estimated_rows, 0)::bigint as row_correction
from s join build_requests b on b.request_id = s.request_id
"""

_REGISTRY = """
registry as (
  select projection_id, database_id, display_name, status, number_points, created_at
  from (select *, row_number() over (partition by projection_id order by logged_at desc, log_id desc)
                    as rn,
               min(logged_at) over (partition by projection_id) as created_at
        from map_status_log)
  where rn = 1 and status <> 'deleted')"""

MAP_REGISTRY_SQL = f"with {_REGISTRY} select * from registry"

EXPIRED_MAPS_SQL = f"""
with {_REGISTRY}, {_CLASSIFY},
owners as (select l.database_id, a.user_id, a.auth_id, a.billing_id
           from linked_databases l join accounts a on a.user_id = l.user_id),
deleted as (select distinct data.user.id as auth_id from signup_events
            where type = 'user.deleted' and data.user.id is not null),
downgrades as (select customer, max(ts) as last_ts from classified
               where error is null and switch = 'pro_to_free' group by customer)
select * from (
  select r.projection_id, r.database_id, o.user_id,
         case when o.auth_id in (select auth_id from deleted) then 'user_deleted'
              when d.last_ts > r.created_at then 'downgrade' end as reason
  from registry r join owners o on o.database_id = r.database_id
  left join downgrades d on d.customer = o.billing_id)
where reason is not null
"""

REGISTRY_HISTORY_SQL = """
with log as (select distinct log_id, projection_id, status, logged_at from map_status_log),
marked as (select *, lag(status) over w is distinct from status as new from log
           window w as (partition by projection_id order by logged_at, log_id)),
stages as (select *, lead(logged_at) over w as ended_at, row_number() over w as position from marked where new
           window w as (partition by projection_id order by logged_at, log_id))
select projection_id, position::integer as position, status, logged_at as started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(logged_at)) / 1e6 as seconds
from stages
"""
