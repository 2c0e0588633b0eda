import datetime as dt
import json
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from slatecraft.functions import text
from slatecraft.functions.numeric import log_loss
from slatecraft.functions.time import epoch_ms, parse_day, utc_date, utc_timestamp
from tests.made_up import (
    EDGE_CASE_REQUEST_BODIES,
    EDGE_CASE_LISTS,
    EDGE_CASE_NUMBERS,
    ms,
)


def parse_texts(spark, parser, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return [value for (value,) in df.select(parser(col("text"))).collect()]


def integer(value):
    field = (value or "").strip(" \t\r\n")
    is_int64 = re.fullmatch(r"-?[0-9]+", field) and -(2**63) <= int(field) < 2**63
    return int(field) if is_int64 else None


def decimal(value):
    field = (value or "").strip(" \t\r\n")
    return float(field) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field) else None


def id_list(value):
    ids = [
        integer(token)
        for token in re.findall(r"[^ \t\r\n]+", re.sub(r"[][]", "", value or ""))
    ]
    return None if None in ids else ids


def id_pairs(value):
    try:
        pairs = json.loads(value or "")
    except ValueError:
        return None

    def is_pair(pair):
        return (
            type(pair) is list
            and len(pair) == 2
            and all(integer(repr(n)) == n for n in pair)
        )

    is_valid = (
        type(pairs) is list
        and pairs
        and all(is_pair(p) and None not in p for p in pairs)
    )
    return pairs if is_valid else None


PARSERS = [
    pytest.param(text.parse_integer, integer, id="integer"),
    pytest.param(text.parse_decimal, decimal, id="decimal"),
    pytest.param(text.parse_id_list, id_list, id="list"),
    pytest.param(text.parse_id_pairs, id_pairs, id="pairs"),
]

FRAGMENTS = [
    "[",
    "]",
    "[[",
    "]]",
    "],[",
    ",",
    " ",
    "\n",
    "-",
    ".",
    "0",
    "7",
    "1,2",
    "9" * 19,
]


@pytest.mark.parametrize(("parser", "plain"), PARSERS)
def test_parsers_match_reference_on_edge_cases(spark, parser, plain):
    texts = EDGE_CASE_NUMBERS + EDGE_CASE_LISTS + EDGE_CASE_REQUEST_BODIES
    assert parse_texts(spark, parser, texts) == [plain(value) for value in texts]


@pytest.mark.parametrize(("parser", "plain"), PARSERS)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rng=st.randoms(use_true_random=True))
def test_parsers_match_reference_on_random_text(spark, parser, plain, rng):
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 5))) for _ in range(1000)]
    texts += [f"[[{value}]]" for value in texts]
    assert parse_texts(spark, parser, texts) == [plain(value) for value in texts]


@pytest.mark.parametrize(
    "time",
    [
        "2019-03-10 02:30:00.001",
        "2019-11-03 01:30",
        "1969-12-31 23:59:59.999",
        "2019-04-09",
    ],
)
def test_timestamp_conversions_ignore_session_time_zone(spark, time):
    df = spark.range(ms(time), ms(time) + 1).withColumn("at", utc_timestamp("id"))
    expected_ts = dt.datetime.fromisoformat(time)
    actual = df.select("at", utc_date("id"), epoch_ms("at")).first()
    assert tuple(actual) == (expected_ts, expected_ts.date(), ms(time))


def test_parse_day_accepts_slashes_or_dashes():
    assert parse_day("2019/04/09") == parse_day("2019-04-09") == dt.date(2019, 4, 9)
    with pytest.raises(ValueError):
        parse_day("09.04.2019")


def test_log_loss_is_numerically_stable(spark):
    df = spark.createDataFrame(
        [(0.0, 1), (5000.0, 0), (5000.0, 1), (-5000.0, 1)], ["z", "t"]
    )
    losses = [loss for (loss,) in df.select(log_loss(col("z"), col("t"))).collect()]
    assert losses == pytest.approx([math.log(2), 5000, 0, 5000])
