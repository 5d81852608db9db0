"""Tests for column expressions on hand-picked values."""

from datetime import UTC, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from mizzle.functions import csv_text, labels, text, times, values
from mizzle.functions.scores import Confusion
from mizzle.sources.tables import create_literal_df
from tests.tables import column

NOON = datetime(2016, 2, 29, 12, tzinfo=UTC)


def fields_of(line):
    return F.transform(csv_text.split_raw_fields(line), csv_text.unquote)


def respelt_instant(time_text):
    return times.format_instant(times.parse_instant(time_text))


EXPECTED = {
    times.parse_instant: {
        "2016-02-29 12:00:00": NOON,
        "2016-02-29T12:00:00Z": NOON,
        "2016-02-29 08:30:00-03:30": NOON,
        "2016-03-01 06:00:00+18:00": NOON,
        "2016-03-01 06:01:00+18:01": None,
        "2015-02-29 12:00:00": None,
        "2016-02-29 12:00:60": None,
        "2016-02-29 12:00:00.5": None,
        "2016-02-29 12:00:00\n": None,
        "2016-02-29 12:00:00+0100": None,
        "2016-2-29 12:00:00": None,
        "0000-01-01 00:00:00": None,
        None: None,
    },
    respelt_instant: {
        "1969-12-31T23:59:58+00:30": "1969-12-31 23:29:58+00:00",
        "soon": None,
    },
    values.parse_number: {
        "-1.5e2": -150.0,
        " .5 ": 0.5,
        "NaN": None,
        "1e999": None,
        "1d": None,
    },
    values.parse_integer: {
        " -7": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.0": None,
    },
    labels.rain_code: {
        "rain": 1,
        "snow": 0,
        "clear": 0,
        "no_rain": 0,
        "Rain": None,
        None: None,
    },
    text.snake_case: {"LinearSVC": "linear_s_v_c", "myÉco": "my_éco", "": ""},
    text.date_in_name: {
        "a_2016-13-40_2017-01-01.csv": "2016-13-40",
        "upload.csv": None,
    },
    text.file_suffix: {"a.csv.tmp": "tmp", "notes": "notes", "a.": ""},
    text.base_form: {
        " Light-Rain!": "lightrain",
        "GRÊLE": "grêle",
        "雨": "雨",
        "??": None,
    },
    csv_text.non_empty_lines: {"a\r\n\r\nb\n\nc\rd": ["a", "b", "c\rd"], "": []},
    fields_of: {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""","",""""': ["a,b", 'say "hi"', "", '"'],
        '1,"cut, here': ["1", "cut, here"],
        '"' + 'x"",' * 50_000 + '"': ['x",' * 50_000],
    },
}


def apply(spark, function, inputs) -> list:
    df = create_literal_df(
        spark, [{"n": n, "t": t} for n, t in enumerate(inputs)], "n int, t string"
    )
    return column(df.withColumn("result", function(F.col("t"))), "result", "n")


@pytest.mark.parametrize("function", EXPECTED, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    assert apply(spark, function, EXPECTED[function]) == list(
        EXPECTED[function].values()
    )


def test_folder_names_are_safe_and_distinct(spark):
    names = [
        "Pier 7, North",
        "..",
        "../up",
        "_hidden",
        "",
        "a/b",
        "a:b",
        "é" * 300,
        "é" * 301,
    ]
    folders = apply(spark, text.folder_name, names)
    assert folders[0] == names[0]
    assert len(set(folders)) == len(names)
    for folder in folders:
        assert folder.isascii() and len(folder) <= 100 and "/" not in folder
        assert not folder.startswith((".", "_"))


def test_reported_scores_round_half_to_even(spark):
    true_positives = F.col("id")
    precision = Confusion(
        true_positives, 2000 - true_positives, F.lit(0), F.lit(0)
    ).reported("precision_score")
    actual = column(spark.range(2001).withColumn("score", precision), "score", "id")
    assert actual == [float(round(Fraction(n, 2000), 3)) for n in range(2001)]


def test_rejects_unknown_score_names(spark):
    with pytest.raises(ValueError, match="unknown score"):
        Confusion.columns().exact("log_loss")
