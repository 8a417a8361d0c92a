"""Test parsing of feed responses and CSV files. All bodies and lines are synthetic."""

from __future__ import annotations

import json
from datetime import date

from tests.support import assert_same_rows, create_df, to_tuples
from tremorline.plans import extract

RUN_DATE = date(2024, 3, 13)


def answer(body: str, **changes) -> dict:
    return {
        "run_date": RUN_DATE,
        "page_id": 1,
        "http_status": 200,
        "body": body,
        **changes,
    }


def make_geojson(*times: object, mag: object = 1.5, **extra_fields) -> str:
    features = [
        {
            "properties": {"time": time, "place": "p", "mag": mag},
            "geometry": {"coordinates": [1, 2, 3]},
        }
        for time in times
    ]
    return json.dumps({**extra_fields, "features": features})


def test_extraction_and_validation_reject_the_same_malformed_responses(spark):
    bodies = [
        make_geojson(1710000000001.0, "soon", mag="2.5"),
        make_geojson(7, end_of_body="x"),
        make_geojson(8) + ',{"end_of_body":true}]}',
        '{"features":[{"properties":5}]}',
    ]
    responses = create_df(spark, "feed_responses", map(answer, bodies))
    parsed = extract.parse_responses(responses)
    unreadable = [(3, "unreadable"), (4, "unreadable")]
    assert_same_rows(
        parsed.select("response_id", "refusal"), [(1, None), (2, None), *unreadable]
    )
    validation_results = extract.validate_responses(responses).select(
        "response_id", "verdict"
    )
    assert_same_rows(validation_results, [(1, "ok"), (2, "ok"), *unreadable])
    rows = extract.explode_pages(parsed).select("time", "magnitude")
    assert_same_rows(rows, [(1710000000001, 2.5), (None, 2.5), (7, 1.5)])


def test_validation_overwrites_only_results_for_the_same_run_date(spark, warehouse):
    earlier = answer("{", response_id=1, run_date=date(2024, 3, 12))
    for response in (
        earlier,
        answer("{", response_id=2),
        answer(make_geojson(), response_id=3),
    ):
        extract.write_validation_results(
            warehouse, create_df(spark, "feed_responses", [response])
        )
    validation_results = warehouse.verdicts.read().select("response_id", "verdict")
    assert_same_rows(validation_results, [(1, "unreadable"), (3, "ok")])
