"""Streaming jobs: final results equal the batch reports, across restarts and replays."""

from __future__ import annotations

import datetime
import os
import uuid

import pandas as pd
import pytest

from reelstat.plans import catalog_sql, shared_sql, streams, visits, visits_sql, words, words_sql
from tests.conftest import assert_same_rows

CASES = [
    ("visit_counter_stream", streams.visit_counter_stream, visits_sql.VISIT_COUNTER_STREAM_SQL),
    ("visits_per_minute_stream", streams.visits_per_minute_stream, visits_sql.VISITS_PER_MINUTE_STREAM_SQL),
    ("published_counter_compaction", streams.published_counter_compaction, visits_sql.FOLDED_VISITS_SQL),
    ("event_counter_stream", streams.event_counter_stream, shared_sql.EVENT_COUNTER_STREAM_SQL),
    ("word_counts_stream", streams.word_counts_stream, words_sql.WORD_COUNTS_SQL),
    ("request_log_ingest", streams.request_log_ingest, visits_sql.REQUEST_LOG_INGEST_SQL),
    ("movie_snapshot_stream_upsert", streams.movie_snapshot_stream_upsert, catalog_sql.MOVIE_SNAPSHOT_UPSERT_SQL),
    ("movie_snapshot_upsert", streams.movie_snapshot_upsert, catalog_sql.MOVIE_SNAPSHOT_UPSERT_SQL),
    ("movie_snapshot_compaction", streams.movie_snapshot_compaction, catalog_sql.MOVIE_SNAPSHOT_UPSERT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_result_matches_batch_reference(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def _landing(scratch):
    folder = f"{scratch}/landing-{uuid.uuid4().hex}"
    os.makedirs(folder)
    return folder


def _movie(movie_id, title, crawled_at, rating_score=8.0):
    return (movie_id, title, title, 2001.0, rating_score, 10, "Drama", "France", "A", "B", "French", "90", "s", crawled_at)


def test_streams_read_tables_of_part_files(spark, sf0001, tmp_path):
    for name in ("visit_requests", "text_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    total = visits.visit_total(spark, sf0001).first()[0]
    assert total > 0 and streams.visit_counter_stream(spark, folder).first()[0] == total
    counts = {tuple(r) for r in words.word_counts(spark, sf0001).collect()}
    assert counts == {tuple(r) for r in streams.word_counts_stream(spark, folder).collect()}
