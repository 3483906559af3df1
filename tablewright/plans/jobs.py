"""Ready-to-run jobs over a folder of raw feeds.

Each job takes a SparkSession and the folder holding the feeds
(``account_snapshots``, ``repo_snapshots``, ``activity_log``,
``fetch_batches``, ``column_specs``) and returns a DataFrame. Jobs that
create tables do so in a fresh database under the session's work root (see
:mod:`tablewright.workspace`) so that runs never collide.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import activity as act
from tablewright.operators import asof, changes, erasure, graph, history, payloads, quality, reconcile, sessions, sketches
from tablewright.operators.conform import conform_to_schema, rejected_rows
from tablewright.operators.latest import latest_account_state, latest_repository_state, snapshot_candidates
from tablewright.plans import loads, tables
from tablewright.sources import mysql_files
from tablewright.sources.feeds import (
    ACCOUNT_RENAMES,
    ACCOUNT_SNAPSHOTS,
    ACTIVITY_LOG,
    COLUMN_SPECS,
    FEED_TARGET,
    FETCH_BATCHES,
    REPO_RENAMES,
    REPO_SNAPSHOTS,
    delivered_columns,
    read_feed,
)
from tablewright.specs import REPOSITORIES, USERS, specs_from_frame
from tablewright.workspace import fresh_database_name, run_dir

log = logging.getLogger(__name__)


def _accounts(spark, d):
    return read_feed(spark, d, ACCOUNT_SNAPSHOTS)


def _repos(spark, d):
    return read_feed(spark, d, REPO_SNAPSHOTS)


def _activity(spark, d):
    return read_feed(spark, d, ACTIVITY_LOG)


def _snapshot_feeds(spark, d):
    return {ACCOUNT_SNAPSHOTS: _accounts(spark, d), REPO_SNAPSHOTS: _repos(spark, d)}


def new_database(spark: SparkSession, job: str) -> str:
    """Create a fresh database for one run of ``job``, located under the work root."""
    name = fresh_database_name(job)
    tables.create_database(spark, name, f"{run_dir(spark, job)}/{name}.db")
    return name


# ------------------------------------------------------------ conform and reject


def conform_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account snapshot fitted to users; rows holding a rejected value are dropped, duplicates kept."""
    return conform_to_schema(_accounts(spark, source_dir), USERS, on_invalid="drop", renames=ACCOUNT_RENAMES)


def conform_repositories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repository snapshot fitted to repositories; rows holding a rejected value are dropped."""
    return conform_to_schema(_repos(spark, source_dir), REPOSITORIES, on_invalid="drop", renames=REPO_RENAMES)


def strict_conform_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account snapshots fitted to users in fail mode: the job stops at a rejected value, naming column and reason."""
    return conform_to_schema(_accounts(spark, source_dir), USERS, on_invalid="fail", renames=ACCOUNT_RENAMES)


def account_rejected_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected value of the account snapshots: record_id, column_name, reason, raw_value."""
    return rejected_rows(_accounts(spark, source_dir), USERS, ["record_id"], ACCOUNT_RENAMES)


def repository_rejected_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected value of the repository snapshots: record_id, column_name, reason, raw_value."""
    return rejected_rows(_repos(spark, source_dir), REPOSITORIES, ["record_id"], REPO_RENAMES)


# ------------------------------------------------------------ catalog tables


def users_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create users in a fresh database, load the accepted live account rows and read the table back."""
    db = new_database(spark, "users_table")
    src = loads.accepted_live_rows(_accounts(spark, source_dir), USERS, ACCOUNT_RENAMES)
    return tables.users_table(spark, db, src)


def repositories_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create repositories in a fresh database, load the accepted live repository rows and read it back."""
    db = new_database(spark, "repositories_table")
    src = loads.accepted_live_rows(_repos(spark, source_dir), REPOSITORIES, REPO_RENAMES)
    return tables.repositories_table(spark, db, src)


def declare_tables_from_specs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create every table the column specs declare and report the columns the catalog holds."""
    db = new_database(spark, "declare_tables")
    return tables.declare_tables(spark, db, specs_from_frame(read_feed(spark, source_dir, COLUMN_SPECS)))


def bootstrap_empty_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset a database to the declared tables, empty; report (table_name, row_count)."""
    db = new_database(spark, "bootstrap")
    specs = specs_from_frame(read_feed(spark, source_dir, COLUMN_SPECS))
    return tables.rebuild_database(spark, db, specs)


def full_refresh_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rejected values, then rebuild a database from the accepted live rows of both feeds."""
    db = new_database(spark, "full_refresh")
    return _full_refresh(spark, source_dir, db)


def _full_refresh(spark: SparkSession, source_dir: str, db: str) -> DataFrame:
    specs = specs_from_frame(read_feed(spark, source_dir, COLUMN_SPECS))
    return loads.full_refresh_load(
        spark, db, _accounts(spark, source_dir), _repos(spark, source_dir), f"{db}_quarantine", specs
    )


def guarded_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the database, then try a rebuild from unconformed live rows; the refusal keeps it intact."""
    db = new_database(spark, "guarded_rebuild")
    _full_refresh(spark, source_dir, db)
    specs = specs_from_frame(read_feed(spark, source_dir, COLUMN_SPECS))
    raw = _accounts(spark, source_dir).where(F.col("http_status") == 200)
    repositories = loads.accepted_live_rows(_repos(spark, source_dir), REPOSITORIES, REPO_RENAMES)
    try:
        tables.rebuild_database(
            spark, db, specs, {USERS.name: raw, REPOSITORIES.name: repositories}, renames={USERS.name: ACCOUNT_RENAMES}
        )
    except tables.SourceError as refused:
        log.warning("rebuild of %s refused, database left as it was: %s", db, refused)
    return tables.table_row_counts(spark, db)


def initial_load_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load users from even batches only if the table is new; a second call with odd batches changes nothing."""
    db = new_database(spark, "initial_load")
    live = loads.accepted_live_rows
    accounts = _accounts(spark, source_dir)
    tables.create_table_if_absent(spark, db, USERS, live(accounts.where(F.col("batch_id") % 2 == 0), USERS, ACCOUNT_RENAMES))
    return tables.create_table_if_absent(
        spark, db, USERS, live(accounts.where(F.col("batch_id") % 2 == 1), USERS, ACCOUNT_RENAMES)
    )


ORG_ADMIN_SCRIPT = [
    "CREATE TABLE orgs USING parquet AS SELECT * FROM users WHERE type = 'Organization'",
    "INSERT INTO orgs SELECT * FROM users WHERE site_admin = true",
    "   ",
    "SELECT * FROM orgs",
]


def ordered_table_script(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the organization and admin table script in a loaded database and return its last result."""
    db = new_database(spark, "table_script")
    _full_refresh(spark, source_dir, db)
    return tables.run_table_script(spark, db, ORG_ADMIN_SCRIPT)


def rebuild_from_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild a database with one row per live account and repository from their latest snapshots."""
    db = new_database(spark, "latest_rebuild")
    specs = specs_from_frame(read_feed(spark, source_dir, COLUMN_SPECS))
    sources = {
        USERS.name: latest_account_state(_accounts(spark, source_dir)).select(*USERS.names),
        REPOSITORIES.name: latest_repository_state(_repos(spark, source_dir)).select(*REPOSITORIES.names),
    }
    return tables.rebuild_database(spark, db, specs, sources)


def upsert_accounts_into_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all account batches into users by users_id; 404 winners remove the account."""
    db = new_database(spark, "upsert_users")
    return loads.upsert_accounts(spark, db, _accounts(spark, source_dir))


def upsert_repositories_into_repositories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all repository batches into repositories by id; 404 winners remove the repository."""
    db = new_database(spark, "upsert_repositories")
    return loads.upsert_repositories(spark, db, _repos(spark, source_dir))


def incremental_batch_load_with_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the first batches, stop, then resume: the ledger equals one uninterrupted run."""
    db = new_database(spark, "incremental_load")
    accounts = _accounts(spark, source_dir)
    loads.incremental_batch_load(spark, db, accounts, max_batches=3)
    return loads.incremental_batch_load(spark, db, accounts)


def _account_candidates(spark, d):
    return snapshot_candidates(_accounts(spark, d), USERS, ACCOUNT_RENAMES, "users_id")


def account_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every insert, update and deletion that each batch causes in users, kept in a table by batch."""
    name = tables.qualified(new_database(spark, "account_change_feed"), "users_changes")
    feed = changes.batch_changes(_account_candidates(spark, source_dir), USERS, "users_id")
    feed.hint("rebalance", "batch_id").write.partitionBy("batch_id").saveAsTable(name)
    return spark.table(name).select("batch_id", "operation", *USERS.names)


def mysql_bulk_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load files and a script that recreate users and repositories on a MySQL server; returns the lines."""
    sources = {
        USERS.name: loads.accepted_live_rows(_accounts(spark, source_dir), USERS, ACCOUNT_RENAMES),
        REPOSITORIES.name: loads.accepted_live_rows(_repos(spark, source_dir), REPOSITORIES, REPO_RENAMES),
    }
    specs = sorted(specs_from_frame(read_feed(spark, source_dir, COLUMN_SPECS)), key=lambda s: s.name, reverse=True)
    return mysql_files.write_bulk_export(spark, sources, specs, "github_data", run_dir(spark, "mysql_bulk_export"))


def mysql_incremental_update(spark: SparkSession, source_dir: str, up_to_batch: int | None = None) -> DataFrame:
    """MySQL statements that bring a users table loaded up to a batch (default: the median one) up to date.

    The statements are also written as script files, deletions first.
    """
    accounts = _accounts(spark, source_dir)
    if up_to_batch is None:
        up_to_batch = accounts.select("batch_id").distinct().agg(F.expr("cast(percentile_disc(0.5) within group (order by batch_id) as long)")).first()[0]
    found = changes.changes_since(_account_candidates(spark, source_dir), USERS, "users_id", up_to_batch or 0)
    folder = run_dir(spark, "mysql_incremental_update")
    mysql_files.update_statements(found, USERS, "users_id").write.parquet(f"{folder}/statements")
    statements = spark.read.parquet(f"{folder}/statements")
    mysql_files.write_update_script(statements, "users_id", f"{folder}/script")
    return statements


# ------------------------------------------------------------ latest state and history


def latest_account_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's winning accepted snapshot, with fetched_at and record_id; deleted accounts left out."""
    return latest_account_state(_accounts(spark, source_dir))


def latest_repository_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each repository's winning accepted snapshot, with fetched_at and record_id; deleted ones left out."""
    return latest_repository_state(_repos(spark, source_dir))


def account_type_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live accounts per stored type and admin flag."""
    return reconcile.account_type_breakdown(latest_account_state(_accounts(spark, source_dir)))


def repository_owner_unknown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live repositories whose owner (name before '/') matches no live account login."""
    return reconcile.repository_owner_unknown(
        latest_repository_state(_repos(spark, source_dir)), latest_account_state(_accounts(spark, source_dir))
    )


def login_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's login as validity intervals (case and padding ignored)."""
    return history.login_history(_accounts(spark, source_dir))


def login_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every login change with the window in which it happened."""
    return history.login_renames(_accounts(spark, source_dir))


def repository_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repository name change with when the new name was first seen."""
    return history.repository_renames(_repos(spark, source_dir))


def deleted_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose latest fetch is 404, with when they were last seen alive and first seen gone."""
    return history.deleted_accounts(_accounts(spark, source_dir))


def login_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logins held by two or more account ids over time."""
    return quality.login_collisions(_accounts(spark, source_dir))


def account_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of account ids linked through shared logins in snapshots and activity."""
    return graph.account_identity_components(spark, _accounts(spark, source_dir), _activity(spark, source_dir))


def repository_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of repository ids that shared a full name at some time, from snapshots and activity."""
    return graph.repository_identity_components(_repos(spark, source_dir), _activity(spark, source_dir))


def rename_chain_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each renamed repository name followed through renames to the last name reached."""
    return graph.resolve_rename_chains(spark, _activity(spark, source_dir))


# ------------------------------------------------------------ activity feed


def accounts_from_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """users rows for every activity actor, from its latest event."""
    return act.accounts_from_activity(_activity(spark, source_dir))


def repositories_from_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """repositories rows for every activity repository, named as at its latest event."""
    return act.repositories_from_activity(_activity(spark, source_dir))


def activity_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """The activity feed with each event once."""
    return act.dedupe_events(_activity(spark, source_dir))


def daily_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct events, actors and repositories per UTC day and event type."""
    return act.daily_event_counts(_activity(spark, source_dir))


def top_repositories_by_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty repositories with the most distinct events."""
    return act.top_repositories_by_events(_activity(spark, source_dir), 20)


def heavy_actor_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actors behind at least one percent of distinct events, with their exact share."""
    return act.heavy_actor_share(_activity(spark, source_dir), 0.01)


def late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events delivered more than an hour after they happened."""
    return act.late_events(_activity(spark, source_dir), 3600)


def payload_parse_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """List payload problems and keep them in a quarantine table, returned as read back."""
    db = new_database(spark, "payload_quarantine")
    act.payload_problems(_activity(spark, source_dir)).write.format("parquet").saveAsTable(
        tables.qualified(db, "payload_quarantine")
    )
    return spark.table(tables.qualified(db, "payload_quarantine"))


def activity_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50 and p99 delivery lag per event type, exact count and maximum."""
    return act.lag_quantiles(_activity(spark, source_dir))


def approx_distinct_actors_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct actors per day."""
    return act.approx_distinct_actors_per_day(_activity(spark, source_dir))


def complete_users_from_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every known account once: latest snapshot state, else the activity-derived row."""
    return reconcile.complete_users(_accounts(spark, source_dir), _activity(spark, source_dir))


def activity_with_account_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event with its actor's account as last fetched before it."""
    return asof.activity_with_account_state(_activity(spark, source_dir), _accounts(spark, source_dir))


def _kept_as_table(df: DataFrame, job: str, table: str) -> DataFrame:
    """`df` written as a table of a new database and read back."""
    name = tables.qualified(new_database(df.sparkSession, job), table)
    df.write.format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def activity_payload_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event with its payload's members as typed columns, kept in a table."""
    return _kept_as_table(payloads.payload_columns(_activity(spark, source_dir)), "activity_payload_columns", "activity_events")


def erase_deleted_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The activity feed without the personal data of deleted accounts, kept in a table."""
    cleaned = erasure.erase_deleted_accounts(_activity(spark, source_dir), _accounts(spark, source_dir))
    return _kept_as_table(cleaned, "erase_deleted_accounts", "activity_log")


def repository_owner_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each live repository with the id of the account that owns it."""
    return asof.repository_owner_links(_repos(spark, source_dir), _accounts(spark, source_dir))


def actor_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each actor's activity in sessions, separated by pauses of over 30 minutes."""
    return sessions.actor_sessions(_activity(spark, source_dir))


def refetch_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts and repositories to fetch next, because their last fetch is missing or outdated."""
    return sessions.refetch_plan(_activity(spark, source_dir), _accounts(spark, source_dir), _repos(spark, source_dir))


def orphan_activity_repos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories seen in activity that no repository snapshot has."""
    return reconcile.orphan_activity_repos(_activity(spark, source_dir), _repos(spark, source_dir))


def activity_actor_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each actor against the account feed: known or not, and whether logins agree."""
    return reconcile.activity_actor_reconciliation(_activity(spark, source_dir), _accounts(spark, source_dir))


# ------------------------------------------------------------ quality reports


def rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected values per target table, column and reason."""
    return quality.rejection_summary(_snapshot_feeds(spark, source_dir))


def batch_rejection_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fetch batch: distinct records and the share holding a rejected value."""
    return quality.batch_rejection_rates(_snapshot_feeds(spark, source_dir))


def batch_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fetch batch: declared against delivered records, copies, finished, status."""
    return quality.batch_count_reconciliation(read_feed(spark, source_dir, FETCH_BATCHES), _snapshot_feeds(spark, source_dir))


def batch_latency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fetch batch: how long after its start its records were fetched, to find slow runs."""
    return quality.batch_latencies(read_feed(spark, source_dir, FETCH_BATCHES), _snapshot_feeds(spark, source_dir))


def load_accounting_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per target table: accepted plus rejected rows account for every input row."""
    return quality.load_accounting(_snapshot_feeds(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column of both feeds: nulls, empties, padding, lengths, distinct values."""
    return quality.column_profile(_snapshot_feeds(spark, source_dir))


def truncated_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that fit only because trailing spaces past 255 characters are cut."""
    return quality.truncated_values(_snapshot_feeds(spark, source_dir))


def redelivered_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys delivered more than once in each feed, with their extra copies."""
    return quality.redelivered_records(
        {
            ACCOUNT_SNAPSHOTS: (_accounts(spark, source_dir), "record_id"),
            REPO_SNAPSHOTS: (_repos(spark, source_dir), "record_id"),
            ACTIVITY_LOG: (_activity(spark, source_dir), "event_id"),
        }
    )


def url_login_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile links of live account records that do not point at the record's own login."""
    return quality.url_login_mismatch(_accounts(spark, source_dir))


def repo_url_name_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live repository records whose API url does not match the full name."""
    return quality.repo_url_name_mismatch(_repos(spark, source_dir))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared columns missing from each feed and feed columns not declared."""
    specs = {s.name: s for s in specs_from_frame(read_feed(spark, source_dir, COLUMN_SPECS))}
    return quality.schema_drift(
        spark, [(delivered_columns(spark, source_dir, feed), specs[target]) for feed, target in FEED_TARGET.items()]
    )


def late_snapshot_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot records fetched before their batch started."""
    return quality.late_snapshot_rows(read_feed(spark, source_dir, FETCH_BATCHES), _snapshot_feeds(spark, source_dir))


def most_fetched_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten accounts with the most distinct snapshot records."""
    return quality.most_fetched_accounts(_accounts(spark, source_dir), 10)


def sampled_rejection_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of account records with a rejected value, estimated from a 10% Bernoulli sample."""
    return quality.sampled_rejection_rate(_accounts(spark, source_dir), 0.1, 7)


def approx_login_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 login length with exact count and maximum."""
    return quality.login_length_quantiles(_accounts(spark, source_dir))


def approx_heavy_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actors behind at least one percent of events, each event counted once."""
    return sketches.approx_heavy_actors(_activity(spark, source_dir), 0.01)


def account_type_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of an account's declared type over time (trimmed, case ignored)."""
    return history.account_type_changes(_accounts(spark, source_dir))


def fetch_run_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fetch run: duration, distinct records delivered and records per second."""
    return quality.fetch_run_durations(read_feed(spark, source_dir, FETCH_BATCHES), _snapshot_feeds(spark, source_dir))
