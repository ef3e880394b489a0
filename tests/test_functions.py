"""Tests for JSON and timestamp expressions against the Python standard library."""

import json
from datetime import datetime, timedelta

import hypothesis
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbsight.functions.counts import parse_class_counts
from curbsight.functions.json_text import parse_json_strict, to_stored_json
from curbsight.functions.times import (
    format_timestamp,
    to_micros,
    parse_timestamp,
    time_bucket_start,
)
from curbsight.schemas import BOX_MAP, COUNT_MAP, TARGET_CLASSES
from tests import brute_force
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, settings

KEYS = st.sampled_from(TARGET_CLASSES) | st.text('car Cbus",:{}\\é', max_size=6)
COUNTS = st.dictionaries(KEYS, st.integers(1, 2**31 - 1), max_size=5)
SEPARATORS = st.tuples(
    st.sampled_from([",", ", ", " ,\n"]), st.sampled_from([":", ": ", "\t: "])
)


@hypothesis.settings(max_examples=5, deadline=None, database=None, derandomize=True)
@hypothesis.given(st.lists(st.tuples(COUNTS, SEPARATORS), min_size=20, max_size=40))
def test_class_counts_match_json_parser_on_valid_and_malformed_input(spark, examples):
    valid = [
        json.dumps(counts, separators=separators) for counts, separators in examples
    ]
    # The malformed JSON strings are synthetic test data.
    malformed = [text[:end] for text in valid for end in range(len(text))]
    malformed += [
        text[:-1] + suffix
        for text in valid
        for suffix in (",}", "}}", "} 1", '},"a":{}')
    ]
    df = spark.createDataFrame([(text,) for text in valid + malformed], "text string")
    for text, actual in df.select(
        "text", parse_class_counts(F.col("text"), TARGET_CLASSES)
    ).collect():
        counts = brute_force.try_parse_json(text)
        assert actual == (
            None if counts is None else tuple(map(counts.get, TARGET_CLASSES))
        ), text


@hypothesis.settings(max_examples=5, deadline=None, database=None, derandomize=True)
@hypothesis.given(st.lists(COUNTS, min_size=20, max_size=40))
def test_stored_json_adds_spaces_after_separators_but_not_inside_keys(spark, examples):
    json_rows = [(json.dumps(counts, ensure_ascii=False),) for counts in examples]
    serialized = to_stored_json(F.from_json("text", COUNT_MAP))
    assert_same_rows(
        spark.createDataFrame(json_rows, "text string").select(serialized), json_rows
    )


def test_box_json_with_single_character_mutation_parses_only_if_valid(spark):
    # The mutated JSON strings are synthetic test data.
    valid_json = '{"car": [[1, 20, 3, 4], [5, 6, 7, 8]], "bus": [[0, 0, 9, 9]]}'
    replacements = ["", *'{}[]",: \\0x\0\ufeff']
    mutations = {
        valid_json[:index] + replacement + valid_json[index + n_removed :]
        for index in range(len(valid_json) + 1)
        for replacement in replacements
        for n_removed in (0, 1)
    }
    df = spark.createDataFrame([(text,) for text in mutations], "text string")
    for text, boxes in df.select(
        "text", parse_json_strict(F.col("text"), BOX_MAP)
    ).collect():
        assert boxes == brute_force.try_parse_json(text), text


def test_ntz_timestamps_are_unaffected_by_dst_transitions(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 44, 59, 999_999),
        datetime(2025, 11, 2, 1, 30),
    ]
    timestamps += [datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(2024, 2, 29)]
    expected = [
        (
            timestamp.strftime(brute_force.TIMESTAMP_FORMAT),
            timestamp.replace(microsecond=0),
            timestamp.replace(
                minute=timestamp.minute // 15 * 15, second=0, microsecond=0
            ),
            (timestamp - datetime.min) // timedelta(microseconds=1),
        )
        for timestamp in timestamps
    ]
    with settings(spark, CLUSTER_LIKE_CONF):
        df = spark.createDataFrame(
            [(timestamp,) for timestamp in timestamps], "time timestamp_ntz"
        )
        formatted = format_timestamp(df.time)
        bucket = time_bucket_start(df.time, timedelta(minutes=15))
        actual = df.select(
            formatted, parse_timestamp(formatted), bucket, to_micros(df.time)
        )
        assert_same_rows(actual, expected)
