"""Streams that stop and go on while files arrive out of order and leave again."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from umzug.plans import loads
from umzug.plans.model import Migration
from umzug.sources.tables import read_table
from umzug.streaming import edges as streams


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def deliveries(spark, source, table, order, tmp_path):
    """Land a third of the table at a time in one folder; the first file is archived after its run."""
    whole = read_table(spark, source, table)
    landing = tmp_path / "landing" / f"{table}.parquet"
    landing.mkdir(parents=True)
    for turn, third in enumerate((2, 0, 1)):
        part = tmp_path / f"part-{third}"
        whole.where(F.pmod(F.xxhash64(*order), F.lit(3)) == third).coalesce(1).write.parquet(str(part))
        shutil.copy(next(part.glob("*.parquet")), landing / f"file-{third}.parquet")
        yield str(landing.parent)
        if turn == 0:
            # The next file lands before the first one leaves, so that the folder always has a schema.
            archived = landing / f"file-{third}.parquet"
        if turn == 1:
            archived.rename(tmp_path / "archived.parquet")


def test_sheet_stream_goes_on_after_stops(spark, odd_dir, tmp_path):
    for folder in deliveries(spark, odd_dir, "profile_sheet", ["src_file", "row_num"], tmp_path):
        users = streams.stream_sheet_upserts(spark, folder)
    assert rows(users) == rows(loads.import_profile_sheets(spark, odd_dir))
    planned = Migration.from_folder(spark, odd_dir)
    assert rows(streams.stream_sheet_upserts(spark, folder, return_table="interests")) == rows(planned.interest_pairs)
    assert rows(streams.stream_sheet_upserts(spark, folder, return_table="preferences")) == rows(planned.hobby_preferences)


def test_hourly_counts_go_on_after_stops(spark, odd_dir, tmp_path):
    for folder in deliveries(spark, odd_dir, "user_docs", ["_id"], tmp_path):
        hourly = streams.stream_hourly_messages(spark, folder)
    assert rows(hourly) == rows(streams.stream_hourly_messages(spark, odd_dir))


def test_edges_of_people_who_come_later_are_kept(spark, odd_dir, tmp_path):
    """Each run brings documents and a third of the sheet rows; likes wait for both of their people."""
    counts = []
    for turn, folder in enumerate(deliveries(spark, odd_dir, "user_docs", ["_id"], tmp_path)):
        sheet = read_table(spark, odd_dir, "profile_sheet").where(F.pmod(F.xxhash64("src_file", "row_num"), F.lit(3)) == turn)
        sheet.write.mode("append").parquet(f"{folder}/profile_sheet.parquet")
        if turn == 0:
            read_table(spark, odd_dir, "hobby_xml").write.parquet(f"{folder}/hobby_xml.parquet")
        counts.append(streams.stream_document_edges(spark, folder).count())
    assert counts[0] < counts[2]
    for table, job in {"likes": loads.build_likes, "messages": loads.build_messages, "skipped_edges": loads.skipped_edges_log,
                       "quarantine": loads.quarantine_document_edges}.items():
        assert rows(streams.stream_document_edges(spark, folder, return_table=table)) == rows(job(spark, odd_dir).select(
            *streams.stream_document_edges(spark, folder, return_table=table).columns)), table


def test_small_files_share_a_batch(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "profile_sheet").repartition(6).write.parquet(f"{tmp_path}/profile_sheet.parquet")
    users = streams.stream_sheet_upserts(spark, str(tmp_path))
    assert rows(users) == rows(loads.import_profile_sheets(spark, odd_dir))
    assert len({path.rsplit("/", 2)[1] for path in users.inputFiles()}) == 1
