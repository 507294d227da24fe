"""Sources, sinks and stores: exact round trips, save modes, malformed-record policies, catalog
tables, JDBC, validated ingestion, compaction, streaming restarts and the command-line jobs."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lumenfold.plans import film_files, pooling_export, trip_feed
from lumenfold.sources import catalog, files
from lumenfold.streaming import trips as S
from lumenfold.tables import MOVIES_DDL, TRIPS_DDL, read_table

from .conftest import SF

# Film rows made up for the test: empty text versus NULL, blanks, quotes, commas, non-ASCII.
AWKWARD_FILMS = [
    ("  Lead and trail  ", "Comedy ", None, "1-Jan-99", 7.1, 10, 70, 1, 2, None, 5, 90, "R", ""),
    ('Quote "inside", comma', "", "Zoë Ångström", "", None, None, None, None, None, None, None, None, None, None),
    ("Repeated", "Drama", "Dir", "2003-07-01", 6.5, 1, 1, 1, 1, 1, 1, 1, "PG", "Remake"),
    ("Repeated", "Drama", "Dir", "2003-07-01", 6.5, 1, 1, 1, 1, 1, 1, 1, "PG", "Remake"),
    ("Back\\slash \\N", "Comedy", "Dir", "March 1, 2000", 8.0, 1, 1, 1, 1, 1, 1, 1, "PG", "x"),
]


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_three_formats_round_trip_exactly(spark, scratch):
    movies = spark.createDataFrame(AWKWARD_FILMS, MOVIES_DDL)
    paths = film_files.write_formats(movies, scratch)
    parquet = film_files.read_format(spark, paths["parquet"], "parquet")
    assert _multiset(parquet) == _multiset(movies)
    for fmt in ("json", "csv"):
        assert _multiset(film_files.read_format(spark, paths[fmt], fmt)) == _multiset(parquet), fmt
    assert all(name.endswith(".snappy.parquet") for name in files.data_files(spark, paths["parquet"]))


def test_json_load_inferred_and_borrowed_schema(spark, scratch):
    movies = spark.createDataFrame(AWKWARD_FILMS, MOVIES_DDL)
    path = os.path.join(scratch, "movies_json")
    movies.write.json(path)
    inferred = film_files.load_json(spark, path)
    types = dict(inferred.dtypes)
    assert types["imdb_votes"] == "bigint" and types["imdb_rating"] == "double" and types["title"] == "string"
    borrowed = film_files.load_json(spark, path, like=movies)
    assert borrowed.columns == movies.columns
    assert _multiset(borrowed) == _multiset(movies)
    assert _multiset(inferred.select(*movies.columns)) == _multiset(movies.select(
        *[F.col(c).cast(types[c]) if c in types else F.lit(None).alias(c) for c in movies.columns]))


def test_save_modes(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x INT")
    path = os.path.join(scratch, "t")
    files.write(df, path)
    with pytest.raises(AnalysisException):
        files.write(df, path)
    files.write(df.limit(1), path, mode="ignore")
    assert files.read(spark, path).count() == 2
    files.write(df, path, mode="append")
    assert files.read(spark, path).count() == 4
    files.write(df.limit(1), path, mode="overwrite")
    assert files.read(spark, path).count() == 1
    with pytest.raises(ValueError):
        files.write(df, path, mode="replace")


# Feed lines made up for the test, in the shapes a raw feed delivers.
FEED_LINES = [
    '{"Title": "Good", "Release_Date": "1-Jan-99", "IMDB_Rating": 7.0, "US_Gross": 5}',
    '{"Title": "Text rating", "IMDB_Rating": "n/a"}',
    "",
    " \t ",
    "null",
    "]",
    "{'Title': 'Single quoted'}",
    '{"Title": "Trailing comma",}',
    '{"Title": "Truncated"',
    '{"Title": "Gross as text", "US_Gross": "12"}',
    '{"Title": "Gross fractional", "US_Gross": 1.5}',
]


def _feed_file(scratch, compressed=False):
    if compressed:
        path = os.path.join(scratch, "feed.json.gz")
        with gzip.open(path, "wt", encoding="utf-8") as out:
            out.write("\n".join(FEED_LINES) + "\n")
    else:
        path = os.path.join(scratch, "feed.json")
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(FEED_LINES) + "\n")
    return path


def test_csv_tells_null_from_texts_like_its_marker(spark, scratch):
    texts = [None, "", "\\N", "\\\\N", "\\", "a\\N", "\\\n\"", " \\N"]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id INT, `a.text` STRING")
    files.write(rows, os.path.join(scratch, "marked"), "csv")
    back = files.read(spark, os.path.join(scratch, "marked"), "csv", "id INT, `a.text` STRING")
    assert _multiset(back) == _multiset(rows)


def test_zone_csv_keeps_text_exactly(spark, scratch):
    # Zone rows made up for the test: "N/A" text, a trailing blank, an accent and a NULL zone.
    zones = spark.createDataFrame(
        [(1, "N/A", "Airport ", "N/A"), (2, "Riverside", "Café Row", "Core"), (3, "Unknown", None, None)],
        "location_id INT, borough STRING, zone STRING, service_zone STRING",
    )
    path = os.path.join(scratch, "zones")
    files.write(zones, path, "csv", quoteAll="true")
    back = files.read_csv_inferred(spark, path)
    assert dict(back.dtypes)["location_id"] == "int"
    assert _multiset(back) == _multiset(zones)
    # A file from a writer that leaves NULL fields empty (rows made up for the test).
    plain = os.path.join(scratch, "zones_plain.csv")
    with open(plain, "w", encoding="utf-8") as out:
        out.write('location_id,borough,zone,service_zone\n1,N/A,"Airport ",N/A\n2,Riverside,Café Row,Core\n'
                  "3,Unknown,,\n")
    assert _multiset(files.read_csv_inferred(spark, plain, null_marker="")) == _multiset(zones)


def test_current_database_restored_after_a_failure(spark):
    before = spark.catalog.currentDatabase()
    with pytest.raises(RuntimeError):
        with catalog.using_database(spark, "lumenfold_test_restore"):
            assert spark.catalog.currentDatabase() == "lumenfold_test_restore"
            raise RuntimeError("stop inside the block")
    assert spark.catalog.currentDatabase() == before


def test_insert_into_table(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id INT, name STRING")
    name = catalog.insert_rows(spark, "lumenfold_test_insert", "people", "id INT, name STRING", rows)
    assert _multiset(spark.table(name)) == _multiset(rows)


def _derby(scratch, name):
    spark_jvm_prop = os.path.join(scratch, "derby.log")
    return f"jdbc:derby:{os.path.join(scratch, name)};create=true", spark_jvm_prop


DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_ingest_validates_and_quarantines(spark, scratch):
    trips_path = os.path.join(SF, "trips.parquet")
    out = trip_feed.ingest_validated(
        spark, trips_path, read_table(spark, SF, "taxi_zones"), os.path.join(scratch, "valid"),
        os.path.join(scratch, "quarantine"),
    )
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    distinct = spark.read.parquet(trips_path).distinct().count()
    assert out.count() + quarantine.count() == distinct
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= set(trip_feed.RULES)
    assert os.path.isdir(os.path.join(scratch, "valid", "pickup_date=2025-01-15"))


def test_ingest_rejects_a_different_schema(spark, scratch):
    wrong = os.path.join(scratch, "wrong")
    read_table(spark, SF, "trips").withColumn("vendor_id", F.col("vendor_id").cast("string")).write.parquet(wrong)
    with pytest.raises(trip_feed.SchemaMismatch):
        trip_feed.ingest_validated(spark, wrong, read_table(spark, SF, "taxi_zones"), wrong + "_v", wrong + "_q")


@pytest.mark.parametrize("shuffle", [True, False])
def test_compaction_writes_exact_file_count(spark, scratch, shuffle):
    trips_df = read_table(spark, SF, "trips").repartition(12)
    path = os.path.join(scratch, f"compact-{shuffle}")
    back = trip_feed.compact(spark, trips_df, path, files_out=5, shuffle=shuffle)
    assert len(files.data_files(spark, path)) == 5
    assert _multiset(back) == _multiset(read_table(spark, SF, "trips"))


def test_streams_restart_without_loss_or_double_counting(spark, scratch):
    trips_df = read_table(spark, SF, "trips")
    cut = dt.datetime(2025, 1, 15)
    source = os.path.join(scratch, "source")
    early, late = trips_df.where(F.col("ingested_at") < cut), trips_df.where(F.col("ingested_at") >= cut)
    counts_ck, counts_sink = os.path.join(scratch, "c_ck"), os.path.join(scratch, "c_sink")
    state_ck, state_table = os.path.join(scratch, "s_ck"), os.path.join(scratch, "s_table")
    early.write.parquet(source)
    S.run_to_end(S.start_zone_counts(spark, source, counts_ck, counts_sink))
    S.run_to_end(S.start_latest_state(spark, source, state_ck, state_table))
    late.write.mode("append").parquet(source)
    for _ in range(2):
        S.run_to_end(S.start_zone_counts(spark, source, counts_ck, counts_sink, files_per_batch=1))
        S.run_to_end(S.start_latest_state(spark, source, state_ck, state_table, files_per_batch=1))
    expected_counts = trips_df.groupBy(
        "pu_location_id", F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("window_start")
    ).agg(F.count_distinct("trip_id").alias("trips"))
    assert _multiset(S.read_zone_counts(spark, counts_sink)) == _multiset(expected_counts)
    expected_state = trip_feed.upsert_latest(spark, os.path.join(scratch, "batch_latest"), trips_df)
    assert _multiset(S.read_latest_state(spark, state_table)) == _multiset(expected_state)


def test_only_merged_batches_are_kept_in_memory(spark, scratch, monkeypatch):
    kept, merge = [], S.U.upsert

    def upsert(session, path, batch, *rest, **options):
        kept.append(batch.is_cached)
        merge(session, path, batch, *rest, **options)

    monkeypatch.setattr(S.U, "upsert", upsert)
    table = os.path.join(scratch, "latest")
    for version in (1, 2):
        batch = spark.createDataFrame([(7, version)], "trip_id BIGINT, ingested_at INT")
        S._upsert_once(batch, table, S.TRIP_KEY, S.TRIP_VERSION, None)
        assert not batch.is_cached
    assert kept == [False, True]
    assert [tuple(r) for r in S.read_latest_state(spark, table).collect()] == [(7, 2)]


def test_runner_lists_and_runs_analyses(spark, scratch, capsys):
    from lumenfold.__main__ import discover, main

    jobs = discover()
    assert "trips.pickups_by_zone" in jobs and "hr.max_salary" in jobs and len(jobs) > 80
    assert main(["list"], spark) == 0
    assert "movies.top_grossing" in capsys.readouterr().out
    out = os.path.join(scratch, "top")
    assert main(["run", "movies.top_grossing", SF, out], spark) == 0
    assert spark.read.parquet(out).count() == 10
    assert main(["run", "no.such", SF, out], spark) == 2


def test_command_line_jobs_check_arguments(capsys):
    assert film_files.main(["only-one"]) == 2
    assert pooling_export.main(["a", "b"]) == 2
    assert "usage" in capsys.readouterr().err


def test_good_comedies_export_is_exact_about_genre(spark, scratch):
    movies = spark.createDataFrame(AWKWARD_FILMS, MOVIES_DDL)
    source = os.path.join(scratch, "movies_json")
    movies.write.json(source)
    out = film_files.export_good_comedies(spark, source, os.path.join(scratch, "out"))
    assert [tuple(r) for r in out.collect()] == [("Back\\slash \\N", 8.0, "March 1, 2000")]


def test_pooling_total_matches_closed_form(spark, scratch):
    trips_df = read_table(spark, SF, "trips")
    zones = read_table(spark, SF, "taxi_zones")
    total = pooling_export.pooling_total(trips_df, zones).first()[0]
    known = trips_df.join(zones.select(F.col("location_id").alias("pu_location_id")), "pu_location_id", "left_semi").count()
    saving = 0.6 * trips_df.agg(F.avg("total_amount")).first()[0]
    closed = known * 289623 / 331893 * 0.05 * (0.3 * (saving - 5) + 1.4)
    assert total == pytest.approx(closed, rel=1e-9)


def test_declared_schema_matches_tables(spark):
    from lumenfold.tables import schema_of

    assert [(f.name, f.dataType) for f in read_table(spark, SF, "trips").schema] == [
        (f.name, f.dataType) for f in schema_of(TRIPS_DDL)]
