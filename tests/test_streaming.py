"""Streams must reach the batch result whatever the order of arrival, the batch cuts and the stops."""

import os
import random
import time
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastemill.catalog import all_jobs
from tastemill.operators.als import fit_als
from tastemill.sides import SIDES
from tastemill.sources import versioned
from tastemill.sources.journal import Journal
from tastemill.sources.tables import Tables
from tastemill.sql_texts import collect_sql_statements
from tastemill.streaming import keyed
from tastemill.streaming import model as model_streams
from tastemill.streaming.batches import STATE_STORE_SETTINGS, process_batches
from tastemill.streaming.feed import read_deduplicated_plays
from tastemill.streaming.model import (
    stream_online_factor_updates,
    stream_refresh_recommendations,
)
from tastemill.streaming.plays import stream_play_counts
from tests import brute_force, datasets
from tests.support import (
    Stopped,
    assert_matches_sql,
    measure_io_bytes,
    check_concurrently,
    create_plays_df,
    collect_vectors,
)

FEEDS = ("play_log", "served_lists")


class FeedSimulator:
    """A copy of the odd tables whose two feeds are shuffled, cut in three and delivered file by file."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder, self.pieces = folder, {}
        for name, rows in datasets.generate_edge_case_tables().items():
            if name in FEEDS:
                random.Random(name).shuffle(rows)
                self.pieces[name] = [rows[piece::3] for piece in range(3)]
                (folder / f"{name}.parquet").mkdir()
            else:
                pq.write_table(
                    datasets.to_arrow(name, rows), folder / f"{name}.parquet"
                )

    def deliver(self, piece):
        for name, pieces in self.pieces.items():
            pq.write_table(
                datasets.to_arrow(name, pieces[piece]),
                self.folder / f"{name}.parquet/{piece}.parquet",
            )


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Runs a job after each delivery. In the second batch, it is stopped after every table it has written."""
    append, doomed_outputs = Journal.append, set()

    def append_and_stop(journal, *arguments):
        number = append(journal, *arguments)
        if doomed_outputs.intersection(Path(journal.folder).parents):
            raise Stopped
        return number

    def run_job(job):
        arrivals = FeedSimulator(tmp_path / job.__name__)
        output = tmp_path / f"{job.__name__}-output"
        stops = []
        run = partial(
            job, spark, str(arrivals.folder), output=str(output), files_per_batch=1
        )
        run()
        arrivals.deliver(0)
        run()
        arrivals.deliver(1)
        doomed_outputs.add(output)
        for _ in range(4):
            try:
                run()
            except StreamingQueryException as error:
                stops.append(str(error))
        doomed_outputs.remove(output)
        assert 1 <= len(stops) <= 3 and all("Stopped" in message for message in stops)
        arrivals.deliver(2)
        return run(), arrivals

    monkeypatch.setattr(Journal, "append", append_and_stop)
    monkeypatch.setattr(versioned, "FAN_IN", 2)
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 50)
    return run_job


def test_streams_with_stops_equal_their_batch_results(spark, odd_dir, run_with_stops):
    def check(name):
        result, _ = run_with_stops(all_jobs()[name])
        assert_matches_sql(result, name, odd_dir)

    check_concurrently(
        spark,
        check,
        [name for name in collect_sql_statements() if name.startswith("stream_")],
    )


def test_a_file_written_long_before_it_arrives_still_counts(spark, odd_dir, tmp_path):
    arrivals = FeedSimulator(tmp_path / "data")
    for piece, age_in_days in enumerate((0, 30, 400)):
        arrivals.deliver(piece)
        written_at = time.time() - age_in_days * 86_400
        os.utime(
            arrivals.folder / f"play_log.parquet/{piece}.parquet",
            (written_at, written_at),
        )
        result = stream_play_counts(
            spark, str(arrivals.folder), output=str(tmp_path / "output")
        )
    assert_matches_sql(result, "stream_play_counts", odd_dir)


def test_online_updates_with_stops_equal_brute_force(odd_dir, run_with_stops):
    result, arrivals = run_with_stops(stream_online_factor_updates)

    users, tracks = (
        brute_force.load_vectors(odd_dir, side) for side in ("user", "track")
    )
    history, seen = brute_force.plays(odd_dir, "train"), set()
    for piece in arrivals.pieces["play_log"]:
        fresh = [(*play[1:3], 1) for play in set(piece) - seen if None not in play[1:3]]
        seen.update(piece)
        history = brute_force.sum_by_pair(history + fresh)
        for own, others, view in (
            (users, tracks, list),
            (tracks, users, brute_force.flipped),
        ):
            active = {row[0] for row in view(fresh)}
            usable = [
                row for row in view(history) if row[0] in active and row[1] in others
            ]
            own.update(brute_force.solve(usable, others))
    for side, expected in (("user", users), ("track", tracks)):
        vectors = collect_vectors(result.filter(result.side == side))
        assert vectors.keys() == expected.keys()
        assert all(
            np.allclose(vectors[name], expected[name], atol=1e-4) for name in expected
        )


def test_online_updates_gain_most_of_what_retraining_gains(spark, medium_dir):
    stored = [brute_force.load_vectors(medium_dir, side.name) for side in SIDES]
    logged = brute_force.count_logged_plays(medium_dir)
    logged_pairs = {play[:2] for play in logged}
    test = [
        row
        for row in brute_force.plays(medium_dir, "test")
        if row[0] in stored[0] and row[:2] not in logged_pairs
    ]
    refit = fit_als(
        create_plays_df(
            spark,
            brute_force.sum_by_pair(brute_force.plays(medium_dir, "train") + logged),
        )
    )
    retrained = [collect_vectors(refit.vectors(side)) for side in SIDES]

    result = stream_online_factor_updates(spark, medium_dir)

    updated = [
        collect_vectors(result.filter(result.side == side.name)) for side in SIDES
    ]
    before, online, best = (
        brute_force.mean_ndcg(brute_force.top_k_lists(*model), test)
        for model in (stored, updated, retrained)
    )
    assert online - before > (best - before) / 2 > 0
    assert all(
        old.keys() < new.keys() for old, new in zip(stored, updated, strict=True)
    )


@pytest.mark.parametrize(
    "job", [stream_online_factor_updates, stream_refresh_recommendations]
)
def test_a_small_batch_costs_no_more_when_other_listeners_are_added(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 500)
    rng, costs = np.random.default_rng(1), []

    def process_and_measure(*arguments):
        costs.append(measure_io_bytes(spark, lambda: process_batches(*arguments)))

    monkeypatch.setattr(model_streams, "process_batches", process_and_measure)
    for n_users in (1500, 9000):
        tables = {
            "plays_train": [(f"u{user}", f"t{user % 3}", 1) for user in range(n_users)],
            "play_log": [(1, "u0", "t1", None, datasets.START_TIME)],
            "user_factors": [
                (f"u{user}", user, rng.normal(size=8)) for user in range(n_users)
            ],
            "track_factors": [
                (f"t{track}", track, rng.normal(size=8)) for track in range(20)
            ],
        }
        job(spark, datasets.write(tmp_path / str(n_users), tables))

    (few_read, few_written), (many_read, many_written) = costs
    assert 0 < many_read < 1.5 * few_read and 0 < many_written < 1.5 * few_written


def test_batches_run_adaptively_and_leave_the_session_as_it_was(
    spark, odd_dir, tmp_path
):
    seen = []

    def handle(batch, batch_id):
        seen.append(
            (batch_id, batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        )

    process_batches(
        read_deduplicated_plays(Tables(spark, odd_dir)), str(tmp_path), handle
    )

    assert seen == [(0, "true")]
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)
