"""Tests for jobs that move and merge files, including failure recovery and idempotency."""

from pathlib import Path
from unittest import mock

import pytest

from mizzle.plans import buckets, training_sets
from mizzle.plans.buckets_sql import PROMOTE_AND_COMPACT, RESET_BUCKETS
from mizzle.plans.training_sets_sql import APPEND_FILES_TO_SPLITS, SPLIT_SET_ROUND_TRIP
from mizzle.schema import SERIES_VALUE_COLUMNS, SOURCE_FIELDS
from mizzle.sources.buckets import BucketStore, Revision
from mizzle.sources.deliveries import BUCKETS, FILE_KEY_COLUMNS, BucketSource
from mizzle.sources.folders import Folder
from mizzle.sources.split_sets import read_split_set
from mizzle.sources.stores import AppendOnlyTable
from mizzle.streaming.readings import stream_daily_chunks
from tests.comparison import assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from tests.tables import (
    HEADER,
    START,
    column,
    read_csv_rows,
    make_message,
    make_observation,
    records,
    run_sql,
    stopped_before_publishing,
    stored,
    format_station_time,
    write_part,
    write_tables,
)

FROM_FOLDER = BucketSource(from_folder=True)


def make_file_record(file_id: int, name: str, *lines: str, station: str = "A") -> dict:
    file_key = {"station": station, "bucket_name": "prod", "file_name": name}
    text = "\n".join([HEADER, *lines])
    return {"file_id": file_id, **file_key, "modified_at": START, "file_text": text}


def test_folder_source_matches_table_source(spark, odd_dir, tmp_path, output):
    files = run_sql(
        "FROM bucket_files WHERE station IN ('Hot, Port', 'idle')", odd_dir
    ).to_pylist()
    files.append(make_file_record(1, "a+b 100%.csv", "1"))
    for file in files:
        path = tmp_path.joinpath(
            "tree", file["station"], file["bucket_name"], file["file_name"]
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
    data_dir = write_tables(tmp_path, bucket_files=files)
    tree_dir = str(tmp_path / "tree")

    table_df = buckets.extract_bucket_rows(spark, data_dir, output.path)
    table_report_df = stored(output / "rows_per_file")
    folder_df = buckets.extract_bucket_rows(
        spark, tree_dir, output.path, source=FROM_FOLDER
    )
    assert_same_rows(folder_df.drop("file_id"), table_df.drop("file_id"))
    assert_same_rows(
        stored(output / "rows_per_file").drop("file_id"),
        table_report_df.drop("file_id"),
    )
    assert column(table_report_df, "n_rows")[:3] == [0, 0, 1]
    assert_same_rows(
        buckets.bucket_inventory(spark, tree_dir, source=FROM_FOLDER).drop("file_id"),
        buckets.bucket_inventory(spark, data_dir).drop("file_id"),
    )


@pytest.mark.parametrize("folder", [".", "absent"])
def test_empty_buckets_return_no_rows(spark, tmp_path, folder):
    assert buckets.extract_bucket_rows(
        spark, str(tmp_path / folder), source=FROM_FOLDER
    ).isEmpty()


def test_promotion_recovers_from_interruption_and_is_idempotent(spark, odd_dir, output):
    with stopped_before_publishing("revisions/v1"):
        buckets.promote_and_compact(spark, odd_dir, output.path)
    for _ in range(2):
        result_df = buckets.promote_and_compact(spark, odd_dir, output.path)
        assert_same_rows(result_df, run_sql(PROMOTE_AND_COMPACT, odd_dir))

    assert not (output / "buckets/revisions/v2").exists()
    assert set(SOURCE_FIELDS) < set(
        read_csv_rows(f"{output.path}/buckets/revisions/v1")[0]
    )
    assert column(stored(output / "undated"), "station") == ["undated"]
    non_csv_sql = "SELECT file_id FROM bucket_files WHERE file_name NOT LIKE '%.csv'"
    catalog_df = BucketStore(output / "buckets").catalog()
    non_csv_df = catalog_df.where("file_name NOT LIKE '%.csv'").select("file_id")
    assert_same_rows(non_csv_df, run_sql(non_csv_sql, odd_dir))


def test_incomplete_write_does_not_remove_source_files(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, bucket_files=[make_file_record(1, "2016-10-01.csv", "1", "2")]
    )
    original_write = Revision.write_history
    with mock.patch.object(
        Revision,
        "write_history",
        lambda revision, df: original_write(revision, df.limit(1)),
    ):
        with pytest.raises(RuntimeError, match="incomplete"):
            buckets.promote_and_compact(spark, data_dir, output.path)
    assert column(BucketStore(output / "buckets").catalog(), "bucket_name") == ["prod"]


def test_new_files_and_closed_chunks_are_appended_to_history(spark, tmp_path, output):
    initial_files = [
        make_file_record(1, "2016-09-01.csv", "1"),
        make_file_record(2, "2016-09-01.csv", "2", station="B"),
    ]
    messages = [make_message(4, 0), make_message(5, 1), make_message(6, 30)]
    data_dir = write_tables(
        tmp_path, bucket_files=initial_files, station_messages=messages
    )
    buckets.promote_and_compact(spark, data_dir, output.path)

    write_part(data_dir, "bucket_files", [make_file_record(3, "2016-09-02.csv", "3")])
    stream_daily_chunks(spark, data_dir, str(tmp_path / "stream"))
    source = BucketSource(chunks_dir=str(tmp_path / "stream"))
    history_df = buckets.promote_and_compact(
        spark, data_dir, output.path, source=source
    )
    assert column(history_df, "s_no") == [1, 2, 3, 4, 5]
    assert set(column(history_df, "bucket_name")) == {"dev"}
    store = BucketStore(output / "buckets")
    assert column(store.catalog(), "revision", "station") == [2, 1]

    write_part(data_dir, "station_messages", [make_message(7, 2)])
    stream_daily_chunks(spark, data_dir, str(tmp_path / "stream"))
    history_df = buckets.promote_and_compact(
        spark, data_dir, output.path, source=source, repack=True
    )
    assert column(history_df, "s_no") == [1, 2, 3, 4, 5, 7]
    assert (column(store.catalog(), "revision"), store.last_compaction()) == ([4, 4], 3)


def write_csv_file(root: Path, path: str, *lines: str) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text("\n".join([HEADER, *lines]))


def test_folder_source_reingests_file_only_if_changed(spark, tmp_path, output):
    def write_and_promote(*lines: str) -> list[int]:
        write_csv_file(tmp_path, "tree/A/prod/2016-10-01.csv", *lines)
        io_paths = str(tmp_path / "tree"), output.path
        return column(
            buckets.promote_and_compact(spark, *io_paths, source=FROM_FOLDER), "s_no"
        )

    assert write_and_promote("1", "2") == [1, 2]
    assert (
        write_and_promote("1", "2", "3", "4")
        == write_and_promote("1", "2", "3", "4")
        == [1, 1, 2, 2, 3, 4]
    )


def test_redelivery_replaces_pending_file(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, bucket_files=[make_file_record(1, "upload.csv", "1")]
    )
    buckets.promote_and_compact(spark, data_dir, output.path)
    new_files = [
        make_file_record(2, "upload.csv", "1", "2"),
        make_file_record(3, "2016-10-01.csv", "3"),
    ]
    write_part(data_dir, "bucket_files", new_files)
    assert column(
        buckets.promote_and_compact(spark, data_dir, output.path), "s_no"
    ) == [1, 2, 3]


def test_folder_source_reads_only_requested_buckets_and_never_silently_skips_files(
    spark, tmp_path
):
    for path in (
        "A/prod/a.csv",
        "_B/prod/b.csv",
        ".C/dev/c.csv",
        "A/simul/_d.csv",
        "A/user/e.csv",
    ):
        write_csv_file(tmp_path, path, "1")
    records_df = FROM_FOLDER.open(spark, str(tmp_path), "dev", "prod").records()
    assert (
        column(records_df, "station") == [".C", "A", "_B"]
        and len(records_df.inputFiles()) == 3
    )
    write_csv_file(tmp_path, "A, North/prod/_f.csv", "1")
    with pytest.raises(ValueError, match="A, North/prod/_f.csv"):
        buckets.extract_bucket_rows(spark, str(tmp_path), source=FROM_FOLDER)


def test_bucket_tree_round_trip_preserves_names_and_splits_large_files(spark, tmp_path):
    lines = list(map(str, range(9000)))
    files = [
        {
            **make_file_record(1, "_é*.csv", *lines, station="Nø/rd"),
            "bucket_name": "initial",
        },
        {
            **make_file_record(2, "ü" * 200 + ".csv", "1", station="é" * 300),
            "bucket_name": "user",
        },
        {**make_file_record(3, "~41.txt", station=""), "bucket_name": "user"},
    ]
    data_dir = write_tables(tmp_path, bucket_files=files)
    first_df = buckets.reset_buckets(spark, data_dir, str(tmp_path / "first"))
    io_paths = str(tmp_path / "first/tree/v1"), str(tmp_path / "second")
    second_df = buckets.reset_buckets(spark, *io_paths, source=FROM_FOLDER)
    assert_same_rows(
        *[df.select(*FILE_KEY_COLUMNS, "n_lines") for df in (first_df, second_df)]
    )

    assert column(spark.read.parquet(f"{io_paths[1]}/buckets/received"), "piece_no")[
        -2:
    ] == [1, 2]
    (copied_file,) = (tmp_path / "second/tree/v1").glob("*/initial/*.csv")
    assert copied_file.read_text().splitlines() == [HEADER, *lines]
    store = BucketStore(Folder(spark, io_paths[1]) / "buckets")
    records_df = store.records(store.catalog().where("bucket_name = 'initial'"))
    assert column(records_df, "row_no", "s_no") == list(range(1, 9001))


def test_daily_chunk_spanning_micro_batches_is_read_as_one_file(
    spark, tmp_path, output
):
    day_messages = [
        make_message(n, n, Humidity=n + 1, Weather_conditions="rain")
        for n in range(24)
        if n != 9
    ]
    data_dir = write_tables(tmp_path, station_messages=day_messages[:5])
    source = BucketSource(chunks_dir=str(tmp_path / "stream"))

    def ingest_and_get_humidity(*messages: dict) -> list[float | None]:
        write_part(data_dir, "station_messages", list(messages))
        stream_daily_chunks(spark, data_dir, source.chunks_dir)
        splits_df = training_sets.append_files_to_splits(
            spark, data_dir, output.path, source=source
        )
        return column(splits_df, "humidity", "ts")

    assert ingest_and_get_humidity(*day_messages[5:8]) == []
    assert ingest_and_get_humidity(*day_messages[8:], make_message(30, 30)) == [
        *range(1, 10),
        None,
        *range(11, 21),
    ]
    late_messages = [
        make_message(40, 9, Humidity=5),
        make_message(41, 9, Humidity=10),
        make_message(42, 60),
    ]
    assert ingest_and_get_humidity(*late_messages) == list(range(1, 21))
    assert (
        len(list(tmp_path.glob("stream/chunks/file_name=2016-10-01_*/*/batch=*"))) == 3
    )

    ingested_files_df = AppendOnlyTable(output / "training_set").read_attached("files")
    known_files_df = ingested_files_df.where("chunk < '2016-10-02'")
    remaining_df = source.open(spark, data_dir, known=known_files_df).records()
    assert remaining_df.count() == 1 and not any(
        "2016-10-01" in path for path in remaining_df.inputFiles()
    )


def test_reset_writes_bucket_tree_and_can_be_rerun(spark, odd_dir, output):
    buckets.promote_and_compact(spark, odd_dir, output.path)
    for _ in range(2):
        result_df = buckets.reset_buckets(spark, odd_dir, output.path)
        assert_same_rows(result_df, run_sql(RESET_BUCKETS, odd_dir))

    tree_dir = Path(output.path, "tree", "v2")
    assert len(list(tree_dir.glob("*/*/*"))) == result_df.count()
    assert {path.name for path in (tree_dir / "Hot, Port").iterdir()} == set(BUCKETS)
    text_by_file_id = {
        file["file_id"]: file["file_text"]
        for file in generate_edge_case_tables()["bucket_files"]
    }
    for file in records(result_df.where("station = 'Hot, Port'")):
        path = tree_dir / file["station"] / file["bucket_name"] / file["file_name"]
        assert path.read_bytes().decode() == text_by_file_id[file["source_file_id"]]


def test_upsert_recovers_from_interruption_and_is_idempotent(spark, tmp_path, output):
    lines = [
        f"1,{format_station_time(1)},A,5",
        f"2,{format_station_time(2)},A,6",
        "3,never,A,7",
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[make_observation(1, 0), make_observation(2, 1, humidity=0.5)],
        bucket_files=[make_file_record(1, "new.csv", *lines)],
    )
    with stopped_before_publishing("archive/changes/part=1"):
        buckets.upsert_files_into_archive(spark, data_dir, output.path)

    merged_df = buckets.upsert_files_into_archive(spark, data_dir, output.path)
    assert column(merged_df, "change_kind", "ts") == ["kept", "updated", "inserted"]
    assert column(stored(output / "quarantine"), "obs_time") == ["never"]
    rerun_df = buckets.upsert_files_into_archive(spark, data_dir, output.path)
    assert column(rerun_df, "change_kind", "ts") == ["kept", "same", "same"]
    assert_same_rows(rerun_df.drop("change_kind"), merged_df.drop("change_kind"))


def test_append_files_to_splits_is_idempotent(spark, odd_dir, output):
    training_sets.append_files_to_splits(spark, odd_dir, output.path)
    rerun_df = training_sets.append_files_to_splits(spark, odd_dir, output.path)
    assert_same_rows(rerun_df, run_sql(APPEND_FILES_TO_SPLITS, odd_dir))


def test_split_sets_support_semicolon_separator_and_reject_extra_labels(
    spark, odd_dir, output
):
    loaded_df = training_sets.split_set_round_trip(
        spark, odd_dir, output.path, separator=";"
    )
    assert_same_rows(loaded_df, run_sql(SPLIT_SET_ROUND_TRIP, odd_dir))

    Path(output.path, "split_set/v1/val_y/extra.csv").write_text(
        "row_id;target_rain\n5;1\n"
    )
    with pytest.raises(ValueError, match="do not match"):
        read_split_set(output / "split_set/v1", ";")
    with pytest.raises(ValueError, match="separator"):
        read_split_set(output / "split_set/v1", "|")


def test_split_sets_without_ids_are_joined_by_position(spark, tiny_dir, tmp_path):
    expected = run_sql(SPLIT_SET_ROUND_TRIP, tiny_dir).drop_columns("row_id")
    for (station, split), split_pdf in expected.to_pandas().groupby(
        ["station", "split_name"]
    ):
        station_dir = tmp_path / "sets" / station
        station_dir.mkdir(parents=True, exist_ok=True)
        split_pdf.set_index("ts")[list(SERIES_VALUE_COLUMNS)].to_csv(
            station_dir / f"{split}_x.csv"
        )
        split_pdf["target_rain"].to_csv(station_dir / f"{split}_y.csv", index=False)
    data_dir = write_tables(tmp_path)
    split_sets_dir = str(tmp_path / "sets")

    loaded_df = training_sets.append_files_to_splits(
        spark, data_dir, split_sets_dir=split_sets_dir
    )
    assert_same_rows(loaded_df.drop("row_id", "file_id"), expected)
    split_pdf["target_rain"][1:].to_csv(station_dir / f"{split}_y.csv", index=False)
    with pytest.raises(ValueError, match="do not match"):
        training_sets.append_files_to_splits(
            spark, data_dir, split_sets_dir=split_sets_dir
        )
