"""Fan out the event stream to one inbox per subscribing team.

Each team has its own ledger. Teams that start together share one stream, so each batch is read and
deduplicated only once. A team that subscribes later, or misses a batch because its inbox write
fails, gets a dedicated stream and checkpoint so the others can continue. The dedicated stream
replays from the first file, and the ledger skips events it already contains.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, create_map, lit, when

from postbag import schemas
from postbag.operators.events import get_first_arrivals
from postbag.operators.headers import mark_opted_in
from postbag.operators.slices import lookup_join
from postbag.schemas import EVENT_COLUMNS, EVENT_KEY
from postbag.sources import files
from postbag.sources.ledger import Ledger
from postbag.sources.scratch import cached
from postbag.sources.tables import empty_dataframe
from postbag.streaming.runner import Run, read_stream, run_batches

_INBOX_SCHEMA = f"{schemas.ENVELOPE}, feed_offset bigint"


def get_inbox(spark: SparkSession, path: str, team: str) -> Ledger:
    """Return a team's inbox ledger under `path`."""
    return Ledger(spark, f"{path}/{team_dir_name(team)}", _INBOX_SCHEMA, EVENT_KEY)


def team_dir_name(team: str) -> str:
    """Return a portable directory name, unique per team even on case-insensitive file systems."""
    slug = re.sub(r"[^A-Za-z0-9]+", "-", team)[:40]
    return f"inbox-{slug}-{hashlib.sha256(team.encode()).hexdigest()[:32]}"


def fan_out(
    source: str, subscriptions: DataFrame, path: str, run: Run, teams_at_once: int = 8
) -> DataFrame:
    """Deliver each event once to every `team` subscribed to its producer, and return all inboxes.

    A team receives headers only for the producer and `event_type` pairs it has opted in to. If
    some inboxes fail, the others finish first and the errors are raised as an ExceptionGroup.
    Concurrency is limited to `teams_at_once` unless `run.interval` is set, in which case all
    teams are processed concurrently.
    """
    spark = subscriptions.sparkSession
    teams_df = (
        subscriptions.dropna(subset="team").groupBy("team").agg(collect_set("producer"))
    )
    producers_by_team = dict(teams_df.collect())
    teams = sorted(producers_by_team)
    write_errors = {}

    def write_inbox(team: str, events_df: DataFrame) -> None:
        subscribed_df = events_df.filter(col("producer").isin(producers_by_team[team]))
        _append_to_inbox(
            subscribed_df,
            subscriptions.filter(col("team") == team),
            get_inbox(spark, path, team),
        )

    def process_batch(batch: DataFrame, stream_teams: list[str]) -> None:
        active_teams = [team for team in stream_teams if team not in write_errors]
        with _shared_events(
            batch, subscriptions.filter(col("team").isin(active_teams))
        ) as events_df:
            errors = _collect_errors(
                {
                    team: writer_pool.submit(write_inbox, team, events_df)
                    for team in active_teams
                }
            )
        write_errors.update(errors)
        if len(errors) == len(active_teams):
            # All writes failed, so these teams keep their checkpoint and retry the batch next run.
            raise errors[active_teams[0]]
        for team in errors:
            _fork_team_checkpoint(spark, run, team_dir_name(team))

    def run_stream(stream_name: str, stream_teams: list[str]) -> None:
        stream_config = replace(run, checkpoint=f"{run.checkpoint}/{stream_name}")
        feed_df = read_stream(spark, source, schemas.EVENT_FEED, run)
        run_batches(
            feed_df, lambda batch, _: process_batch(batch, stream_teams), stream_config
        )

    max_workers = max(len(teams), 1) if run.interval else teams_at_once
    futures = {}
    with ThreadPoolExecutor(max_workers) as writer_pool, ThreadPoolExecutor(
        max_workers
    ) as reader_pool:
        for stream_name, stream_teams in _assign_teams_to_streams(
            spark, run, teams
        ).items():
            futures |= dict.fromkeys(
                stream_teams, reader_pool.submit(run_stream, stream_name, stream_teams)
            )
    if failures := _collect_errors(futures) | write_errors:
        raise ExceptionGroup(
            f"these inboxes are behind: {list(failures)}", list(failures.values())
        )
    inbox_dfs = (
        get_inbox(spark, path, team).read().select(lit(team), "*") for team in teams
    )
    return reduce(
        DataFrame.union,
        inbox_dfs,
        empty_dataframe(spark, f"team string, {_INBOX_SCHEMA}"),
    )


def _assign_teams_to_streams(
    spark: SparkSession, run: Run, teams: list[str]
) -> dict[str, list[str]]:
    """Map each stream's checkpoint subdirectory name to its teams.

    Teams from the initial run stay on the shared stream until they have their own checkpoint.
    """
    teams_by_dir = {team_dir_name(team): team for team in teams}
    manifest_path = f"{run.checkpoint}/_first_teams"
    if not files.exists(spark, manifest_path):
        files.write(spark, manifest_path, "\n".join(teams_by_dir).encode())
    initial_dirs = set(files.read(spark, manifest_path).decode().split())
    for unsubscribed_dir in initial_dirs - teams_by_dir.keys():
        _fork_team_checkpoint(spark, run, unsubscribed_dir)
    teams_by_stream = defaultdict(list)
    for dir_name, team in teams_by_dir.items():
        is_shared = dir_name in initial_dirs and not files.exists(
            spark, f"{run.checkpoint}/{dir_name}"
        )
        teams_by_stream["shared" if is_shared else dir_name].append(team)
    return teams_by_stream


def _fork_team_checkpoint(spark: SparkSession, run: Run, dir_name: str) -> None:
    """Create a team's own checkpoint. This must happen before any batch it misses is committed."""
    files.ensure_directory(spark, f"{run.checkpoint}/{dir_name}")


@contextmanager
def _shared_events(batch: DataFrame, listings: DataFrame) -> Iterator[DataFrame]:
    """Yield the first arrival of each event from subscribed producers, cached for all teams."""
    producers_df = listings.select("producer").distinct()
    subscribed_df = lookup_join(
        batch, producers_df, ["producer"], spread_by=None, how="left_semi"
    )
    # Let AQE coalesce cached partitions for small batches. Each stream has its own session.
    batch.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
    )
    with cached(
        get_first_arrivals(subscribed_df).select(
            *EVENT_COLUMNS, "headers", "feed_offset"
        )
    ) as events_df:
        # Populate the cache first so concurrent readers do not each compute uncached partitions.
        events_df.count()
        yield events_df


def _append_to_inbox(
    subscribed_df: DataFrame, listings: DataFrame, ledger: Ledger
) -> None:
    headers = coalesce("headers", create_map().cast("map<string, string>"))
    events_df = mark_opted_in(subscribed_df, listings).select(
        *EVENT_COLUMNS, when(col("opted_in"), headers).alias("headers"), "feed_offset"
    )
    ledger.append_new(events_df, source=subscribed_df, position="feed_offset")


def _collect_errors(futures: Mapping[str, Future]) -> dict[str, BaseException]:
    """Wait for all futures and return their exceptions, keyed by team."""
    return {
        team: future.exception()
        for team, future in futures.items()
        if future.exception()
    }
