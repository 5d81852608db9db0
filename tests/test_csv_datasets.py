"""Tests that CSV partitions written directly by tasks match the output of Spark's writer."""

from pathlib import Path

from mizzle.sources import csv_datasets
from mizzle.sources.csv_datasets import write_csv, write_small_partitions
from mizzle.streaming.readings import stream_daily_chunks
from tests.tables import make_message, write_tables


def read_file_contents(root: str, pattern: str) -> list[tuple[Path, bytes]]:
    files = sorted(path for path in Path(root).rglob(pattern) if path.is_file())
    return [(path.parent.relative_to(root), path.read_bytes()) for path in files]


def test_write_small_partitions_matches_spark_writer_and_is_idempotent(
    spark, output, monkeypatch
):
    monkeypatch.setattr(csv_datasets, "ROWS_PER_FILE", 4)
    # Synthetic edge cases for CSV quoting, escaping and encoding.
    texts = [
        "rain",
        None,
        "",
        " a, b ",
        'say "no"',
        "two\nlines",
        "cr\r",
        "Érinø ☔",
        "#",
        "\\",
    ]
    records = [
        (place, 1, n, text, n * 1e-5 or None)
        for place in ("Port A, B (2)", "~~C3~89+x")
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        records, "place string, batch long, n int, text string, x double"
    )
    df = df.repartition(2, "n").sortWithinPartitions("place", "batch", "n")

    spark_output = output / "usual"
    direct_output = output / "written directly"
    write_csv(df, spark_output, partition_by=["place", "batch"])
    for _ in range(2):
        write_small_partitions(df, direct_output, ["place", "batch"])
    assert read_file_contents(direct_output.path, "*") == read_file_contents(
        spark_output.path, "part-*.csv"
    )


def test_stream_writes_one_file_per_day(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, station_messages=[make_message(1, 1), make_message(2, 30)]
    )
    assert stream_daily_chunks(spark, data_dir, output.path).count() == 2
    assert len(read_file_contents((output / "chunks").path, "*")) == 2
