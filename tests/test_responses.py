"""Test edge cases in raw JSON responses against hand-computed results."""

import json

import pytest

from flightlake.plans.master_data.sync import sync_airports
from flightlake.plans.quality.json_shapes import count_paths
from flightlake.plans.quality.response_profile import profile_json_structure
from flightlake.schemas import AIRPORTS, CITIES, COUNTRIES, RESPONSES
from flightlake.sources.master_pages import audit_pages, explode_page_records
from flightlake.sources.schedule_responses import parse_schedules
from tests.support.comparing import as_tuples
from tests.support.tables import create_df, make_response, write_table

USED_JOBS = ["response_shape_profile"]

NEXT_LINKS = [{"@Rel": "next", "@Href": "https://api.example/next"}]


def make_country_page(response_id, countries, links=NEXT_LINKS, **columns):
    body = {
        "CountryResource": {
            "Countries": {"Country": countries},
            "Meta": {"Link": links},
        }
    }
    return make_response(response_id, "countries", body, **columns)


def name(language, text):
    return {"@LanguageCode": language, "$": text}


@pytest.mark.parametrize(
    ("statuses", "outcomes"),
    [
        ([200, 404, 200, 500, 200], ["page", "skipped", "page", "failed", "ignored"]),
        ([429, 429, 429, 200], ["retry", "retry", "retry", "page"]),
        ([429, 429, 429, 429, 200], ["retry", "retry", "retry", "failed", "ignored"]),
    ],
)
def test_pagination_run_ends_at_first_failure(spark, statuses, outcomes):
    pages = [
        make_country_page(seq, [{}], status=status, url="same")
        for seq, status in enumerate(statuses)
    ]
    audited = audit_pages(create_df(spark, RESPONSES, pages * 2))
    assert as_tuples(audited, "response_id", "outcome") == list(enumerate(outcomes))


def test_records_are_parsed_from_arrays_maps_and_single_objects(spark):
    a, b = {"CountryCode": "A"}, {"CountryCode": 12}
    payloads = [[a, b], {"z": a, "10": b, "2": a}, b | {"Names": {}}, [], [a]]
    records = explode_page_records(
        create_df(
            spark, RESPONSES, [make_country_page(*page) for page in enumerate(payloads)]
        )
    )
    expected = [
        (0, 0, "A"),
        (0, 1, "12"),
        (1, 0, "A"),
        (1, 1, "12"),
        (1, 2, "A"),
        (2, 0, "12"),
    ]
    assert as_tuples(records, "response_id", "pos", "code") == expected


def test_only_first_english_name_in_list_is_used(spark):
    names = [
        [name("fr", "Nord"), name("EN", "North")],
        [name("de", "Nord")],
        name("de", "Feld"),
        [{"@LanguageCode": "en"}, name("en", "Second")],
    ]
    page = make_country_page(1, [{"Names": {"Name": entry}} for entry in names])
    records = explode_page_records(create_df(spark, RESPONSES, [page]))
    assert as_tuples(records, "pos", "name") == [
        (0, "North"),
        (1, None),
        (2, "Feld"),
        (3, None),
    ]


def test_sync_quarantines_invalid_record_and_loads_first_valid_duplicate(
    spark, data_dir, warehouse
):
    records = [
        {
            "AirportCode": "AAA",
            "CityCode": city,
            "CountryCode": "XA",
            "Names": {"Name": name("en", text)},
        }
        for city, text in [("???", "First"), ("ALP", "Second"), ("ALP", "Third")]
    ]
    write_table(
        data_dir,
        RESPONSES,
        [
            make_response(
                1, "airports", {"AirportResource": {"Airports": {"Airport": records}}}
            )
        ],
    )
    write_table(data_dir, COUNTRIES, [{"code": "XA"}])
    write_table(data_dir, CITIES, [{"city_code": "ALP"}])
    write_table(data_dir, AIRPORTS, [])
    assert as_tuples(sync_airports(spark, data_dir, warehouse.root), "name") == [
        ("Second",)
    ]
    assert as_tuples(warehouse.quarantined("airports").read(), "row_key", "rule") == [
        ("1/0", "unknown:city_code")
    ]


def test_missing_operating_days_default_to_daily_but_null_is_preserved(spark):
    schedule = {
        "Flight": {"MarketingCarrier": {"AirlineID": "ZZ", "FlightNumber": "0402"}}
    }
    entries = [
        schedule,
        schedule | {"OperatingDays": {"DaysOfOperation": None}},
        {"Flight": [schedule["Flight"]]},
    ]
    responses = create_df(
        spark,
        RESPONSES,
        [make_response(1, "schedules", {"ScheduleResource": {"Schedule": entries}})],
    )
    assert as_tuples(
        parse_schedules(responses), "pos", "flight_number", "operating_days", "rule"
    ) == [
        (0, "0402", "1111111", None),
        (1, "0402", None, None),
        (2, None, "1111111", "not_a_single_flight"),
    ]


def test_json_profile_handles_nesting_and_keeps_last_duplicate_key(spark):
    bodies = [
        '{"a": 1, "a": [[true, null]], "": {"b.c": "x"}}',
        '{"a": NaN}',
        "[1]",
        r'{"z\ud800": 1}',
    ]
    profile = profile_json_structure(
        create_df(
            spark,
            RESPONSES,
            [make_response(n, "x", body) for n, body in enumerate(bodies)] * 2,
        )
    )
    assert as_tuples(profile, "path", "json_type", "occurrences") == [
        ("", "object", 1),
        (".b.c", "string", 1),
        ("a", "array", 1),
        ("a[]", "array", 1),
        ("a[][]", "boolean", 1),
        ("a[][]", "null", 1),
        ("z?", "number", 1),
    ]


def walk_json_values(value, path):
    if isinstance(value, dict):
        members = [
            (key if path is None else f"{path}.{key}", member)
            for key, member in value.items()
        ]
    else:
        members = (
            [(f"{path}[]", member) for member in value]
            if isinstance(value, list)
            else []
        )
    for member_path, member in members:
        json_types = {
            "{": "object",
            "[": "array",
            '"': "string",
            "t": "boolean",
            "f": "boolean",
            "n": "null",
        }
        yield member_path, json_types.get(json.dumps(member)[0], "number")
        yield from walk_json_values(member, member_path)


@pytest.mark.parametrize("tail", ["", ",", "]", ' "', " {}"])
def test_deeply_nested_json_is_profiled_only_when_valid(tail):
    depth = 12_000
    counts = count_paths(
        '{"a": 1, "a":'
        + "[" * depth
        + '{"]\\"": [], "n": null}'
        + "]" * depth
        + "}"
        + tail
    )
    assert len(counts) == (0 if tail else depth + 3)
    assert counts["a" + "[]" * depth + '.]"', "array"] == (not tail)
