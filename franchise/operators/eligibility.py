"""Eligibility: the five rules applied to per-account activity.

The cohort plan reads the edit log once (see :mod:`franchise.operators.activity`),
then joins the small per-account result to ``account`` -- whose counter
threshold Catalyst pushes into the scan -- and removes excluded groups with an
anti join.  Edits of accounts that fail the counter or group rule cannot
matter; they are dropped before the first shuffle while the list of the others
is small enough to broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from franchise.functions.timestamps import parse_optional_ts14, tenure_cutoff, ts_literal
from franchise.operators.activity import first_edits, user_activity
from franchise.rules import Rules
from franchise.session import broadcast_if_small, reliable_checkpoint
from franchise.sources.tables import WikiTables, as_text, decode_name

COHORT_COLUMNS = [
    "user_id", "user_name", "user_editcount", "user_registration",
    "user_editcount_ns0_last_year", "user_editcount_ns0_all_time",
]

RULE_FLAGS = ["pass_counter", "pass_lifetime", "pass_recent", "pass_tenure", "pass_not_bot"]
RULE_NAMES = ["counter", "lifetime", "recent", "tenure", "not_bot"]


def excluded_accounts(user_groups: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """Distinct ids with a membership of an excluded group (exact, case-sensitive
    names; expiry ignored).  Ids without an account row stay."""
    return user_groups.where(F.col("ug_group").isin(list(groups))).select("ug_user").distinct()


def bot_accounts(user_groups: DataFrame) -> DataFrame:
    return excluded_accounts(user_groups, ("bot",))


def qualified_accounts(tables: WikiTables, rules: Rules) -> DataFrame:
    """``user_id`` of the accounts that pass the rules that need no edits: the
    stored counter and the excluded groups."""
    excluded = excluded_accounts(tables.user_groups, rules.excluded_groups)
    accounts = tables.account.where(F.col("user_editcount") >= rules.min_total).select("user_id")
    return accounts.join(excluded, accounts.user_id == excluded.ug_user, "left_anti")


def _accounts(tables: WikiTables) -> DataFrame:
    return as_text(tables.account, "user_registration").select(
        "user_id", decode_name("user_name").alias("user_name"), "user_editcount", "user_registration"
    )


def _activity_columns(activity: DataFrame) -> DataFrame:
    return activity.select(
        "user_id",
        F.col("main_recent").alias("user_editcount_ns0_last_year"),
        F.col("main_edits").alias("user_editcount_ns0_all_time"),
        "first_edit",
    )


def eligible_detail(tables: WikiTables, rules: Rules, as_of: datetime, until: datetime | None = None) -> DataFrame:
    """Eligible accounts with the six cohort columns plus ``first_edit``."""
    activity = user_activity(tables, rules, as_of, until, qualified_accounts(tables, rules))
    return eligible_from_activity(activity, tables, rules, as_of)


def eligible_from_activity(activity: DataFrame, tables: WikiTables, rules: Rules, as_of: datetime) -> DataFrame:
    """Apply the five rules to a per-account activity table (``user_id,
    main_edits, main_recent, first_edit``), whether computed from the log or
    maintained incrementally."""
    tenure_at = tenure_cutoff(ts_literal(as_of), rules)
    activity = _activity_columns(activity).where(
        (F.col("user_editcount_ns0_all_time") >= rules.min_total)
        & (F.col("user_editcount_ns0_last_year") >= rules.min_recent)
        & (F.col("first_edit") <= tenure_at)
    )
    accounts = _accounts(tables).where(F.col("user_editcount") >= rules.min_total)
    joined = accounts.join(activity, "user_id")
    excluded = excluded_accounts(tables.user_groups, rules.excluded_groups)
    return joined.join(excluded, joined.user_id == excluded.ug_user, "left_anti")


def eligible_accounts(tables: WikiTables, rules: Rules, as_of: datetime, until: datetime | None = None) -> DataFrame:
    """Accounts that meet all five rules at ``as_of``: the six cohort columns.

    ``until`` restricts the log to edits made by then (point in time); without
    it, edits after ``as_of`` count, as in a daily run.
    """
    return eligible_detail(tables, rules, as_of, until).select(*COHORT_COLUMNS)


def with_registration(cohort: DataFrame) -> DataFrame:
    """Add ``registration`` (parsed; null or empty gives null) and
    ``pseudo_registration`` (registration, else the first edit)."""
    registration = parse_optional_ts14("user_registration", "user_registration")
    return cohort.withColumn("registration", registration).withColumn(
        "pseudo_registration", F.coalesce(F.col("registration"), F.col("first_edit"))
    )


def eligible_cohort(tables: WikiTables, rules: Rules, as_of: datetime) -> DataFrame:
    """The cohort as the report keeps it: six columns, ``registration`` and
    ``pseudo_registration``.  The fallback reuses the first edit that the
    activity scan already computed, so no per-account lookup happens."""
    detail = with_registration(eligible_detail(tables, rules, as_of))
    return detail.select(*COHORT_COLUMNS, "registration", "pseudo_registration")


def imputed_registration(tables: WikiTables, rules: Rules, as_of: datetime) -> DataFrame:
    return eligible_cohort(tables, rules, as_of).select("user_id", "registration", "pseudo_registration")


def rule_predicates(rules: Rules, as_of: datetime) -> dict[str, Column]:
    """Pass flags over ``user_editcount, main_edits, main_recent, first_edit,
    excluded``; accounts without edits have nulls there and fail."""
    tenure_at = tenure_cutoff(ts_literal(as_of), rules)
    return {
        "pass_counter": F.coalesce(F.col("user_editcount") >= rules.min_total, F.lit(False)),
        "pass_lifetime": F.coalesce(F.col("main_edits") >= rules.min_total, F.lit(False)),
        "pass_recent": F.coalesce(F.col("main_recent") >= rules.min_recent, F.lit(False)),
        "pass_tenure": F.coalesce(F.col("first_edit") <= tenure_at, F.lit(False)),
        "pass_not_bot": ~F.col("excluded"),
    }


def rule_inputs(tables: WikiTables, rules: Rules, as_of: datetime, until: datetime | None = None,
                users: DataFrame | None = None) -> DataFrame:
    """Every account row (or those in ``users``) with its activity (null when
    it has none) and whether it is in an excluded group."""
    activity = user_activity(tables, rules, as_of, until, users)
    excluded = excluded_accounts(tables.user_groups, rules.excluded_groups).select(
        F.col("ug_user"), F.lit(True).alias("in_group")
    )
    accounts = _accounts(tables)
    if users is not None:
        accounts = accounts.join(users.select("user_id").distinct(), "user_id", "left_semi")
    joined = accounts.join(activity, "user_id", "left")
    flagged = joined.join(excluded, joined.user_id == excluded.ug_user, "left")
    return flagged.withColumn("excluded", F.coalesce(F.col("in_group"), F.lit(False))).drop("ug_user", "in_group")


def rule_outcomes(tables: WikiTables, rules: Rules, as_of: datetime, until: datetime | None = None,
                  users: DataFrame | None = None) -> DataFrame:
    """One row per account (or per account in ``users``): which rules it
    passes and whether it is eligible."""
    preds = rule_predicates(rules, as_of)
    flags = rule_inputs(tables, rules, as_of, until, users).select("user_id", *(p.alias(n) for n, p in preds.items()))
    eligible = F.col(RULE_FLAGS[0])
    for name in RULE_FLAGS[1:]:
        eligible = eligible & F.col(name)
    return flags.withColumn("eligible", eligible)


def sole_rule_failures(outcomes: DataFrame) -> DataFrame:
    """How many accounts fail exactly one rule, per rule; all five rows appear."""
    aggs = []
    for flag, name in zip(RULE_FLAGS, RULE_NAMES):
        others = [F.col(f) for f in RULE_FLAGS if f != flag]
        cond = ~F.col(flag)
        for o in others:
            cond = cond & o
        aggs.append(F.count_if(cond).alias(name))
    counts = outcomes.agg(*aggs)
    return counts.select(F.expr(
        f"stack({len(RULE_NAMES)}, " + ", ".join(f"'{n}', {n}" for n in RULE_NAMES) + ") as (rule_name, cnt)"
    ))


def recent_activity(tables: WikiTables, rules: Rules, as_of: datetime) -> DataFrame:
    """Accounts passing the counter and recent rules, with the recent count."""
    activity = _activity_columns(user_activity(tables, rules, as_of)).where(
        F.col("user_editcount_ns0_last_year") >= rules.min_recent
    )
    accounts = _accounts(tables).where(F.col("user_editcount") >= rules.min_total)
    return accounts.join(activity, "user_id").select(*COHORT_COLUMNS[:5])


def tenured_accounts(tables: WikiTables, rules: Rules, as_of: datetime) -> DataFrame:
    """Accounts passing the counter rule with some edit at or before the tenure cutoff."""
    activity = first_edits(tables).where(F.col("first_edit") <= tenure_cutoff(ts_literal(as_of), rules))
    accounts = tables.account.where(F.col("user_editcount") >= rules.min_total).select("user_id")
    return accounts.join(activity.select("user_id"), "user_id")


def lifetime_activity(tables: WikiTables, rules: Rules, as_of: datetime) -> DataFrame:
    """Lifetime counted edits of accounts passing the counter rule and having
    at least one counted edit; the lifetime threshold is not applied."""
    activity = user_activity(tables, rules, as_of).where(F.col("main_edits") > 0)
    accounts = tables.account.where(F.col("user_editcount") >= rules.min_total).select("user_id")
    return accounts.join(activity, "user_id").select(
        "user_id", F.col("main_edits").alias("user_editcount_ns0_all_time")
    )


def stage_counts(tables: WikiTables, rules: Rules, as_of: datetime) -> DataFrame:
    """Sizes of the intermediate sets behind the cohort, from one pass over
    the per-account rule inputs."""
    preds = rule_predicates(rules, as_of)
    inputs = rule_inputs(tables, rules, as_of)
    counter = preds["pass_counter"]
    counts = inputs.agg(
        F.count_if(counter & preds["pass_recent"]).alias("recently_active"),
        F.count_if(counter & preds["pass_tenure"]).alias("tenured"),
        F.count_if(counter & (F.col("main_edits") > 0)).alias("lifetime_active"),
        F.count_if(counter & preds["pass_lifetime"]).alias("lifetime_qualified"),
        F.count_if(counter & preds["pass_lifetime"] & preds["pass_recent"] & preds["pass_tenure"]
                   & preds["pass_not_bot"]).alias("eligible"),
    )
    names = ["recently_active", "tenured", "lifetime_active", "lifetime_qualified", "eligible"]
    stages = counts.select(F.expr(
        f"stack({len(names)}, " + ", ".join(f"'{n}', {n}" for n in names) + ") as (stage, cnt)"
    ))
    bots = excluded_accounts(tables.user_groups, rules.excluded_groups).agg(F.count(F.lit(1)).alias("cnt"))
    return stages.unionByName(bots.select(F.lit("bots").alias("stage"), "cnt"))


def parameter_sweep(tables: WikiTables, rules: Rules, as_of: datetime,
                    totals: list[int], recents: list[int]) -> DataFrame:
    """Cohort size for every pair of lifetime (also the counter) and recent
    thresholds.

    Each candidate account emits one row per grid cell it satisfies -- at most
    ``len(totals) * len(recents)`` rows, a bound set by the grid -- and the
    cells are counted; cells nobody satisfies come from the grid with 0.
    """
    preds = rule_predicates(rules, as_of)
    lowest = min(totals)
    inputs = rule_inputs(tables, rules, as_of).where(
        preds["pass_tenure"] & preds["pass_not_bot"]
        & (F.col("user_editcount") >= lowest) & (F.col("main_edits") >= lowest)
        & (F.col("main_recent") >= min(recents))
    )
    grid = F.array(*(F.struct(F.lit(t).alias("min_total"), F.lit(r).alias("min_recent"))
                     for t in totals for r in recents))
    level = F.least(F.col("user_editcount"), F.col("main_edits"))
    cells = inputs.select(F.explode(F.filter(
        grid, lambda c: (c["min_total"] <= level) & (c["min_recent"] <= F.col("main_recent"))
    )).alias("cell")).groupBy("cell.min_total", "cell.min_recent").agg(F.count(F.lit(1)).alias("cnt"))
    spark = tables.account.sparkSession
    all_cells = spark.createDataFrame(
        [(t, r) for t in totals for r in recents], "min_total int, min_recent int"
    )
    return all_cells.join(cells, ["min_total", "min_recent"], "left").select(
        "min_total", "min_recent", F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt")
    )


def cohort_edits(tables: WikiTables, rules: Rules, as_of: datetime) -> DataFrame:
    """All distinct edits of cohort accounts whose registration is unknown."""
    from franchise.operators.activity import actor_accounts
    from franchise.sources.tables import parsed_revisions

    unknown = eligible_detail(tables, rules, as_of).where(
        F.coalesce(F.col("user_registration"), F.lit("")) == ""
    ).select("user_id")
    # Materialise the small actor list once: the size check and the join read it.
    actors = reliable_checkpoint(actor_accounts(tables.actor).join(unknown, "user_id"))
    revs = parsed_revisions(tables.revision).select("rev_id", "rev_actor", "ts")
    # The actor list of the selected accounts is small next to the log.
    edits = revs.join(broadcast_if_small(actors), revs.rev_actor == actors.actor_id)
    return edits.select("user_id", "rev_id", "ts").dropDuplicates(["rev_id"])


def lookup_eligibility(tables: WikiTables, names: DataFrame, rules: Rules, as_of: datetime) -> DataFrame:
    """Check a list of names (column ``name``) at once: one row per distinct
    name and matching account, with the rule flags; nulls when no account has
    exactly that name."""
    wanted = names.select("name").distinct()
    accounts = _accounts(tables).select("user_id", F.col("user_name").alias("name"))
    # Materialised once: it sizes the log filter and joins the outcomes.
    matched = reliable_checkpoint(wanted.join(accounts, "name", "left"))
    outcomes = rule_outcomes(tables, rules, as_of, users=matched.where(F.col("user_id").isNotNull()))
    return matched.join(outcomes, "user_id", "left").select("name", "user_id", *RULE_FLAGS, "eligible")
