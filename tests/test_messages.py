"""Tests for publishing, parsing and validating JSON events. The malformed message bodies are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_tuples,
)
from tests.feeds import CARD_NUMBER, create_history_df, create_messages_df, transaction
from txnlake.catalog import load_sql
from txnlake.functions.payloads import decode_body
from txnlake.plans import events, jobs
from txnlake.quality.messages import (
    rejection_reason,
    profile_payload_fields,
    passes_fast_validation,
    with_rejection_reason,
)
from txnlake.quality.repairs import repair_messages
from txnlake.schemas import FIELDS
from txnlake.sources.feeds import read_history
from txnlake.steps.jobs import json_encode


def parse_bodies(spark, *bodies) -> list[dict]:
    """Parse each message body and return its non-null transaction fields."""
    rows = collect_records(
        events.parse_messages(create_messages_df(spark, *bodies))
        .orderBy("arrival_id")
        .select(*FIELDS)
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def assert_bodies_match_history(events_df, history_df) -> None:
    rows_by_id = {row["row_id"]: row for row in collect_records(history_df)}
    for event in collect_records(events_df):
        row, body = rows_by_id.pop(event["row_id"]), json.loads(event["body"])
        assert body.pop(events.INDEX_KEY) == row["row_id"] and set(body) <= set(FIELDS)
        assert all(repr(body.get(name)) == repr(row[name]) for name in FIELDS)
    assert not rows_by_id


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_published_events_are_time_ordered_and_match_source_rows(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    published_df = jobs.event_publish(spark, data_dir)
    assert_matches_sql(
        published_df.drop("body"),
        load_sql("txnlake.plans", "event_positions"),
        data_dir,
    )
    assert_bodies_match_history(published_df, read_history(spark, data_dir))


def test_encoded_bodies_match_source_rows(spark, awkward_dir):
    assert_bodies_match_history(
        json_encode(spark, awkward_dir), read_history(spark, awkward_dir)
    )


def test_publish_and_parse_round_trip_is_lossless(spark, lake):
    history_df = create_history_df(
        spark,
        transaction("plain"),
        transaction(
            "not numbers", amt=math.nan, lat=math.inf, long=-math.inf, merchant="NaN"
        ),
        transaction(
            "imitation",
            job='","amt":"NaN"',
            street="line\nbreak \\ \U0001f600",
            cc_num=2**63 - 1,
        ),
        dict.fromkeys(FIELDS),
    )
    assert events.publish_events(history_df, lake) == 4
    assert_same_rows(
        events.parse_messages(lake.inbox.read()).select(*FIELDS),
        history_df.select(*FIELDS),
    )


def test_publish_continues_message_ids_and_generates_missing_row_ids(spark, lake):
    history_df = create_history_df(
        spark, transaction("late", 9), transaction("early", 1)
    )
    events.publish_events(history_df, lake)
    events.publish_events(history_df.drop("row_id"), lake)
    published = collect_tuples(
        events.published_events_table(lake).read(), "message_id", "seq", "row_id"
    )
    assert published == [(0, 0, 1), (1, 1, 0), (2, 0, 0), (3, 1, 1)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped = [
        {"amt": "12.5"},
        {"amt": "NaN"},
        {"amt": True},
        {"zip": 1.0},
        {"zip": 2**31},
        {"cc_num": [1]},
        {"zip": {}},
    ]
    assert (
        parse_bodies(
            spark, *({"job": "x"} | field | {"city": "y"} for field in mistyped)
        )
        == [{"city": "y", "job": "x"}] * 7
    )


def test_parser_keeps_json_text_in_string_fields_and_matches_only_exact_top_level_keys(
    spark,
):
    body = {
        "state": 12,
        "city": True,
        "job": {"a": [1]},
        "cc_num": CARD_NUMBER,
        "Amt": 1.0,
        "extra": {"amt": 2.0},
    }
    assert parse_bodies(spark, body) == [
        {"state": "12", "city": "true", "job": '{"a":[1]}', "cc_num": CARD_NUMBER}
    ]


def test_parser_preserves_json_literals(spark):
    expected = {
        '{"amt":1e999,"lat":-1E999,"long":1e2}': {"long": 100.0},
        '{"amt":NaN,"d":{"amt":"x"}}': {"amt": math.nan},
        '{"amt":"NaN","lat":-Infinity}': {"lat": -math.inf},
        '{"job":NaN}': {"job": "NaN"},
        '{"city":1E3,"job":1.10}': {"city": "1E3", "job": "1.10"},
        '{"job": [1.10, null, {"b": "s \\"b1\\""}]}': {
            "job": '[1.10,null,{"b":"s \\"b1\\""}]'
        },
        '{"city":"{x","job":"null","zip":1,"zip":"2","dob":""}': {
            "city": "{x",
            "job": "null",
            "dob": "",
        },
        '{"\\u007aip":7,"job":"x","job":null}': {"zip": 7},
    }
    assert repr(parse_bodies(spark, *expected)) == repr(list(expected.values()))


def test_parser_returns_no_fields_unless_body_is_a_single_json_object(spark):
    valid = '{"trans_num": "a"}'
    malformed = [
        None,
        "",
        valid[:-1],
        f"[{valid}]",
        f"{valid} x",
        valid * 2,
        f"{valid}}}",
        "{'trans_num': 'a'}",
    ]
    malformed += [
        b'{"trans_num": "\xff"}',
        '{"trans_num": "a",}',
        '{"trans_num":"a"},"x":1',
        '{"zip": 01}',
    ]
    assert parse_bodies(spark, f" {valid}\n", *malformed) == [
        {"trans_num": "a"},
        *[{}] * len(malformed),
    ]


def test_rejection_reason_is_the_first_failed_check(spark):
    expected = {
        None: "empty",
        "": "empty",
        " ": "not_an_object",
        '{"trans_num": "a"}, {"end": 1}': "not_an_object",
        '{"zip": "1"}': "wrong_type",
        '{"trans_num": 7}': "wrong_type",
        '{"trans_num": "a", "zip": 1e2}': "wrong_type",
        '{"trans_num": "a", "\\u007aip": "1"}': "wrong_type",
        '{"trans_num": ""}': "no_id",
        '{"trans_num": "a", "trans_num": null}': "no_id",
        '{"nested": {"trans_num": "a"}}': "no_id",
        '{"memo": "\\"trans_num\\": 1"}': "no_id",
        '{"trans_num": "a", "amt": NaN, "zip": -2147483648, "job": null, "Zip": "x"}': None,
        '{"zip": "1", "zip": 1, "trans_num": "a"}': None,
    }
    actual = collect_tuples(
        with_rejection_reason(create_messages_df(spark, *expected)),
        "message_id",
        "reason",
    )
    assert [reason for _, reason in actual] == list(expected.values())


@pytest.fixture(scope="module")
def damaged_messages(spark):
    rng = random.Random(0)
    valid_body = json.dumps(
        transaction("a", job='say "é"', cc_num=9 * 10**17, zip=999_999_999)
        | {"Unnamed: 0": 1}
    )

    def mutate_body() -> str:
        start = rng.randrange(len(valid_body))
        return (
            valid_body[:start]
            + rng.choice(["", *'"\\,:{}09.-e \t', "null"])
            + valid_body[start + rng.randrange(3) :]
        )

    return create_messages_df(spark, valid_body, *(mutate_body() for _ in range(5000)))


def test_fast_validation_never_accepts_a_body_that_full_validation_rejects(
    damaged_messages,
):
    body = col("body")
    accepted_df = damaged_messages.filter(passes_fast_validation(decode_body(body)))
    assert 500 < accepted_df.count() < 4500
    assert collect_records(accepted_df.filter(rejection_reason(body).isNotNull())) == []


def test_all_null_bronze_rows_match_not_an_object_rejections(damaged_messages):
    rejected_df = with_rejection_reason(damaged_messages).filter(
        "reason = 'not_an_object'"
    )
    rows = collect_tuples(
        events.parse_messages(damaged_messages), "arrival_id", *FIELDS
    )
    all_null_ids = [
        (arrival_id,) for arrival_id, *fields in rows if fields == [None] * len(FIELDS)
    ]
    assert len(all_null_ids) > 500 and all_null_ids == collect_tuples(
        rejected_df, "message_id"
    )


def test_fast_path_parsing_matches_per_value_parsing(damaged_messages):
    padded_df = damaged_messages.withColumn("body", concat("body", lit(b" ")))
    assert_same_rows(
        events.parse_messages(padded_df), events.parse_messages(damaged_messages)
    )


def test_repair_coerces_only_unambiguous_numeric_values(spark):
    repairable = {
        "trans_num": "a",
        "cc_num": str(CARD_NUMBER),
        "amt": "12.5",
        "zip": 7.0,
        "lat": math.nan,
        "is_fraud": True,
    }
    unrepairable = [
        {"cc_num": float(CARD_NUMBER)},
        {"amt": "$12.5"},
        {"zip": 7.5},
        {"zip": True},
        {"trans_num": None},
    ]
    messages_df = create_messages_df(
        spark,
        repairable,
        json.dumps(repairable)[:-1],
        *(repairable | field for field in unrepairable),
    )
    assert collect_tuples(repair_messages(messages_df), "message_id", *repairable) == [
        (0, "a", CARD_NUMBER, 12.5, 7, None, 1)
    ]


def test_field_profile_counts_duplicate_messages_and_keys_once(spark):
    messages_df = create_messages_df(
        spark, '{"amt": "1", "amt": 1.0, "\\u00e9": {"zip": 1}}', '{"amt": NaN}', "[1]"
    )
    profile_df = profile_payload_fields(messages_df.union(messages_df))
    assert collect_tuples(
        profile_df, "field_name", "json_type", "message_count", "in_schema"
    ) == [
        ("amt", "decimal", 2, True),
        ("é", "object", 1, False),
    ]
