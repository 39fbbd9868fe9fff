"""CSV export parsing against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import math
import os
import re
import uuid

import pandas as pd
import pytest

INTEGER = re.compile(r"[+-]?[0-9]+\Z")
DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\Z")


def _typed(value, kind):
    if value is None or value == "":
        return None
    if kind == "bigint":
        return int(value) if INTEGER.match(value) else None
    if kind == "double":
        if value == "NaN":
            return math.nan
        return float(value) if DECIMAL.match(value) else None
    return value


def _key(row):
    return tuple((v is None, "nan" if isinstance(v, float) and math.isnan(v) else str(v)) for v in row)


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(r))
    return out


def exports_lines_schema():
    return "file_name STRING, line_no BIGINT, line STRING"


# Hand-made export lines exercising the dialect; the values are invented for the test.
EDGE_FILE = [
    "\ufeffmovie_id,title,year,rating_score,rating_count,genres,countries,directors\r",
    '1,"Plain, with comma",1999,7.5,100,Drama,US,Dir A\r',
    '2,"Two\r',
    'lines, and ""quotes""",2001,NaN,,Comedy,US,Dir B\r',
    "",
    "3,Short,2000",
    "4,Too,many,fields,1,2,3,4,5",
    '5,"x"junk,1994.7,n/a,12,"",null,\\N',
    '6,"three',
    "",
    'line field",2020,8,7,Drama,"A / B",D',
    "7, spaced ,2024.5,9.0,1e3,NaN,  ,",
    '8,"never closed,2000,1,1,x,y,z',
    "9,after,2000,1,1,x,y,z",
]


def test_movie_analysis_writes_every_report(spark, scratch, sf001):
    from reelstat.operators import ranking, trends
    from reelstat.plans import exports as export_jobs

    output = f"{scratch}/analysis-{uuid.uuid4().hex}"
    cleaned = export_jobs.run_movie_analysis(export_jobs.parsed_exports(spark, sf001), output)
    reports = [
        "parsed_records", "quarantine", "movies", "missing_profile", "cleaning_audit", "movies_cleaned",
        "rating_statistics", "country_leaderboard", "popular_top_rated", "yearly_trend", "best_per_country",
    ]
    written = {name: spark.read.parquet(f"{output}/{name}") for name in reports}
    assert written["cleaning_audit"].count() == 1
    assert sorted(written["yearly_trend"].collect()) == sorted(trends.yearly_trend(cleaned).collect())
    assert sorted(written["country_leaderboard"].collect()) == sorted(
        ranking.group_leaderboard(cleaned, "countries").collect()
    )
    assert written["movies_cleaned"].count() == cleaned.count()


def test_concurrent_writes_finish_then_raise(spark, scratch):
    from reelstat.sources.sinks import write_tables

    folder = f"{scratch}/writes-{uuid.uuid4().hex}"
    spark.range(3).write.parquet(f"{folder}/taken")
    with pytest.raises(Exception):
        write_tables({f"{folder}/taken": spark.range(5), f"{folder}/a": spark.range(4), f"{folder}/b": spark.range(2)})
    assert spark.read.parquet(f"{folder}/taken").count() == 3
    assert spark.read.parquet(f"{folder}/a").count() == 4
    assert spark.read.parquet(f"{folder}/b").count() == 2
