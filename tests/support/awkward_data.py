"""A small synthetic test dataset dominated by ties, boundary values and malformed records.

Values have low cardinality, so that keys collide and timestamps fall exactly on window boundaries. A third of the
flights are versions of one flight, the dates include both DST transitions, and response bodies, files and pages are
deliberately corrupted in every way that the load jobs must handle.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from flightlake import schemas
from flightlake.sources.master_pages import ENDPOINTS, Endpoint
from tests.support.tables import make_flight, make_response, utc, write_table

NAN = float("nan")
ABSENT = object()

# Code, latitude, longitude and time zone.
AIRPORTS = [
    ("HUB", 49.0, 2.5, "Europe/Paris"),
    ("TWN", 49.5, 2.5, "Europe/Paris"),
    ("TWO", 49.5, 2.5, "Europe/Paris"),
    ("SYD", -33.9, 151.2, "Australia/Sydney"),
    ("KTM", 27.7, 85.4, "Asia/Kathmandu"),
    ("EAS", -16.7, 179.8, "Pacific/Fiji"),
    ("WES", -16.8, -179.9, "UTC"),
    ("NIL", 0.0, 0.0, "+01:00"),
    ("hub", NAN, 3.0, "PST"),
    ("NA", 12.0, None, "Outer/Nowhere"),
    ("POL", 89.9, 10.0, None),
    ("FAR-TOO-LONG", 89.9, -170.0, ""),
]
CODES = [airport[0] for airport in AIRPORTS]
DAYS = [
    date.fromisoformat(f"2025-{day}")
    for day in ("03-02", "03-29", "03-30", "03-31", "04-06", "05-19", "05-28")
]


class _RandomDataGenerator(Random):
    def rarely(
        self, default: object, *edge_cases: object, chance: float = 0.08
    ) -> object:
        return self.choice(edge_cases) if self.random() < chance else default

    def airport(self) -> str | None:
        return self.rarely(self.choice(["HUB"] * 6 + CODES), None, "???")

    def instant(self) -> datetime:
        start = utc(self.choice(DAYS).isoformat()) + timedelta(
            minutes=15 * self.randrange(97)
        )
        return start + timedelta(
            microseconds=self.rarely(0, -1, 1, 999_999, chance=0.3)
        )


def _drop_absent(**fields: object) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def _generate_master_tables(rng: _RandomDataGenerator) -> dict:
    airports = [
        {
            "iata_code": code,
            "name": rng.choice(["Field", None, "x" * 256]),
            "city_code": rng.choice(["ALP", "ALP", "alp", None]),
            "country_code": rng.choice(["XA", "XA", "NA", "", None]),
            "latitude": latitude,
            "longitude": longitude,
            "timezone": timezone,
            "location_type": rng.choice(["Airport", None]),
        }
        for code, latitude, longitude, timezone in AIRPORTS
    ]
    airport_pairs = [
        ("HUB", "HUB"),
        ("HUB", "TWN"),
        *((rng.airport(), rng.airport()) for _ in range(45)),
    ]
    airport_pairs += [("SYD", "C0"), *((f"C{i}", f"C{i + 1}") for i in range(11))]
    routes = [
        {
            "id": 2 * i,
            "departure_airport": origin,
            "arrival_airport": destination,
            "distance": rng.rarely(0, 120, -1),
            "important": rng.random() < 0.5,
        }
        for i, (origin, destination) in enumerate(airport_pairs)
    ]
    return {
        schemas.COUNTRIES: [
            {"code": "XA", "name": "\U0001f6eb" * 100},
            {"code": "NA", "name": "é" * 101},
        ],
        schemas.CITIES: [
            {"city_code": "ALP", "country_code": "XA"},
            {"city_code": "", "country_code": "xa"},
        ],
        schemas.AIRPORTS: airports,
        schemas.AIRLINES: [
            {"airline_code": "ZZ", "airline_name": "Zed Air"},
            {"airline_code": "Y1"},
        ],
        schemas.AIRCRAFTS: [
            {"aircraft_code": "320", "model": "Twin"},
            {"aircraft_code": "V12"},
        ],
        schemas.ROUTES: routes,
    }


def _generate_flights(rng: _RandomDataGenerator) -> list[dict]:
    delays = [-600, 0, 0, 899, 900, 901, 1800, 2700, 7200, -7200, 86_400]
    rows = []
    for i in range(1500):
        is_hot_key = i % 3 == 0
        sched_dep = (
            datetime(2025, 3, 30, 2, 30)
            if is_hot_key
            else rng.instant().replace(second=0, microsecond=0)
        )
        sched_arr = sched_dep + timedelta(minutes=15 * rng.randrange(-1, 14))
        actual_dep, actual_arr = (
            ts + timedelta(seconds=rng.choice(delays)) for ts in (sched_dep, sched_arr)
        )
        sched_dep, sched_arr, actual_dep, actual_arr = (
            f"{ts:%F %T}" for ts in (sched_dep, sched_arr, actual_dep, actual_arr)
        )
        row = make_flight(
            5 * i, sched_dep, sched_arr, left=actual_dep, landed=actual_arr
        ) | {
            "route_id": 2 if is_hot_key else rng.rarely(2 * rng.randrange(59), 1),
            "total_journey_duration": [
                "PT1H",
                "PT45M",
                "PT1H30M",
                "P1DT15M",
                "PT2700S",
                "PT",
                "1h",
            ][i % 7],
            "route_sens": rng.rarely("OUT", "RETURN", chance=0.02),
            "marketing_carrier_airline_id": (
                "ZZ"
                if is_hot_key
                else rng.rarely(rng.choice(["ZZ", "Y1"]), "zz", "Y", "")
            ),
            "marketing_carrier_flight_number": (
                "7"
                if is_hot_key
                else rng.rarely(str(rng.randrange(40)), "007", "7 ", "")
            ),
            "equipment_aircraft_code": rng.rarely(rng.choice(["320", "V12"]), "v12"),
        }
        for column in list(row)[1:]:
            malformed_times = (
                ["24:00:00", "7:05:00", "", "10:00:00\n", "10:00"]
                if column.endswith("_time")
                else []
            )
            row[column] = rng.rarely(row[column], None, *malformed_times, chance=0.025)
        rows.append(row)
    return rows


def _generate_weather_docs(rng: _RandomDataGenerator) -> list[dict]:
    documents = []
    for _ in range(700):
        observed_at = rng.instant()
        conditions = rng.choices(
            ["Rain", "rain", "Mist", "Fog", "Snow", None], k=rng.randrange(3)
        )
        readings = {
            "temperature": rng.rarely(
                rng.randrange(-4, 40) / 2, None, NAN, 288.15, -40.0
            ),
            "wind_speed": rng.rarely(rng.randrange(20) / 2, None, NAN, 14.99, 15.0),
            "visibility": rng.choice(
                [0, 999, 1000, 5000, 10_000, 10_000, 10_000, None]
            ),
            "conditions": rng.rarely(conditions, None),
        }
        ttl = timedelta(minutes=rng.rarely(90, -5, 0, 15, 40_000, chance=0.15))
        documents.append(
            {
                "airport": rng.airport(),
                "timestamp": rng.rarely(
                    observed_at, None, utc("2025-05-19 22:30"), utc("2025-05-20 00:00")
                ),
                "valid_until": rng.rarely(
                    observed_at + ttl, None, utc("2025-05-20 00:00"), chance=0.03
                ),
                "weather": rng.rarely(readings, None, {}),
            }
        )
    return [
        {"doc_id": doc_id, **row}
        for doc_id, row in enumerate(documents + rng.choices(documents, k=80))
    ]


def _generate_body(rng: _RandomDataGenerator, payload: dict) -> str | None:
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    return rng.rarely(
        text,
        None,
        "",
        text[:-1],
        text + "}",
        text + text,
        f"{text},1",
        f"[{text}]",
        f" {text}\n",
    )


def _generate_master_record(rng: _RandomDataGenerator, endpoint: Endpoint) -> object:
    def make_name() -> dict:
        text = rng.rarely(
            rng.choice(["Field", 'Ünï "é"']),
            "",
            " ",
            None,
            ABSENT,
            12,
            "x" * 101,
            "x" * 256,
        )
        return _drop_absent(
            **{"@LanguageCode": rng.choice(["en", "EN", "fr", ABSENT]), "$": text}
        )

    code = rng.rarely(
        rng.choice(["HUB", "NA", "ALP", "ZZ", 320, "NEW", "new", "XB"]),
        "",
        None,
        1.5,
        "x" * 11,
    )
    names = {
        "Name": rng.choice(
            [make_name(), make_name(), [make_name(), make_name(), make_name()]]
        )
    }
    coordinates = {
        "Latitude": rng.rarely(49.0, "49.0", 48, None, chance=0.2),
        "Longitude": 2.5,
    }
    record = _drop_absent(
        CountryCode=rng.rarely(rng.choice(["XA", "XA", "XA", "XB"]), "xa", ABSENT),
        CityCode=rng.rarely(rng.choice(["ALP", "ALP", "ALP", "NEW"]), "", None),
        Names=rng.rarely(names, None, ABSENT, {"Name": []}, {"Name": "bare"}),
        Position=rng.rarely({"Coordinate": coordinates}, ABSENT),
        TimeZoneId=rng.rarely("Europe/Paris", ABSENT),
        UtcOffset=rng.rarely(ABSENT, 1, "+01:00 (winter)"),
        AirlineID_ICAO=rng.rarely("ZZZ", None, "x" * 11),
        AirlineEquipCode=rng.rarely("A320", ABSENT, True),
    )
    return rng.rarely(
        record | {endpoint.code_field: code}, None, "stray", {}, chance=0.03
    )


def _generate_master_responses(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for endpoint in ENDPOINTS:
        resource_key, collection_key, record_key = endpoint.record_path.split(".")
        for run_id in range(12):
            for page in range(4):
                url = f"https://api.example/{endpoint.name}?" + rng.rarely(
                    f"xoffset=1&offset={page}00&a=b", "page=x"
                )
                records = [_generate_master_record(rng, endpoint) for _ in range(6)]
                entries = rng.rarely(
                    records,
                    dict(zip("zyxwvu", records)),
                    records[0],
                    [],
                    {},
                    "text",
                    chance=0.25,
                )
                next_link = {"@Rel": "next", "@Href": rng.rarely(url + "0", "")}
                links = rng.rarely(
                    [{"@Rel": "Next", "@Href": "help"}, next_link],
                    next_link,
                    [],
                    chance=0.2,
                )
                body = _generate_body(
                    rng,
                    {
                        resource_key: {
                            collection_key: {record_key: entries},
                            "Meta": {"Link": links},
                        }
                    },
                )
                statuses = [429] * rng.rarely(0, 1, 3, 4, chance=0.2) + [
                    rng.rarely(200, 404, 404, 500, None)
                ]
                columns = {
                    "run_id": run_id,
                    "seq": 7000 * page,
                    "url": url,
                    "fetched_at": rng.instant(),
                }
                rows += [
                    make_response(0, endpoint.name, body, status=status, **columns)
                    for status in statuses
                ]
    return rows


def _generate_schedule_responses(rng: _RandomDataGenerator) -> list[dict]:
    def make_entry() -> object:
        carrier = _drop_absent(
            AirlineID=rng.rarely(rng.choice(["ZZ", "Y1"]), ABSENT, None, 12),
            FlightNumber=rng.rarely(
                rng.choice([7, "7", "007", 11, 12, 99]), 7.5, ABSENT, ""
            ),
        )
        days = {
            "DaysOfOperation": rng.rarely(
                rng.choice(["1010100", "0000011"]), None, 1111100, "101", "1x11111"
            )
        }
        flight = {"MarketingCarrier": carrier}
        fields = _drop_absent(
            Flight=rng.rarely(flight, [flight, flight], None, ABSENT),
            OperatingDays=rng.rarely(days, None, ABSENT, {}, chance=0.3),
        )
        return rng.rarely(fields, None, 3, chance=0.03)

    def make_body() -> str | None:
        entries = rng.rarely(
            [make_entry(), make_entry(), make_entry()],
            make_entry(),
            [],
            None,
            "none",
            chance=0.3,
        )
        return _generate_body(rng, {"ScheduleResource": {"Schedule": entries}})

    return [
        make_response(
            0, "schedules", make_body(), origin=rng.airport(), destination=rng.airport()
        )
        | {
            "status": rng.rarely(200, 404, 429, 500, None, chance=0.4),
            "flight_date": rng.rarely(date(2025, 5, 28), None, date(2025, 6, 4)),
            "fetched_at": utc(rng.choice(["2025-05-26", "2025-05-27"])),
        }
        for _ in range(220)
    ]


def _generate_weather_responses(rng: _RandomDataGenerator) -> list[dict]:
    def make_body() -> str | None:
        conditions = [
            {"main": rng.rarely("Rain", 5, None)} for _ in range(rng.randrange(3))
        ]
        payload = _drop_absent(
            main=rng.rarely(
                _drop_absent(temp=rng.rarely(12.5, -3, 1e-7, "12", None, True, ABSENT)),
                None,
                7,
            ),
            wind=rng.rarely({"speed": rng.rarely(4, 0.1, [4])}, ABSENT, {"Speed": 4}),
            visibility=rng.rarely(
                9000, ABSENT, None, 9000.0, 2**31, -(2**31), "9000", chance=0.3
            ),
            weather=rng.rarely(
                conditions, {"main": "Rain"}, None, ABSENT, [{}], ["Rain"]
            ),
        )
        return _generate_body(rng, payload)

    return [
        make_response(
            0,
            "weather",
            make_body(),
            airport=rng.airport(),
            status=rng.rarely(200, 500, None),
        )
        | {"fetched_at": rng.instant()}
        for _ in range(300)
    ]


def _generate_history_page(rng: _RandomDataGenerator, page_id: int) -> dict:
    def make_time() -> str:
        return rng.rarely(
            rng.choice(["02:30", "02:45", "03:00", "03:05", "14:30", "23:50"]),
            "&mdash;",
            "24:00",
        )

    def make_airport() -> str:
        code = rng.rarely(rng.choice(["HUB", "HUB", "TWN"]), "NIL", "SYD")
        return rng.rarely(
            f'Town (Old) &amp; Co <a href="/x">({code})</a>&nbsp;',
            "nowhere",
            f"A ({code}) x",
        )

    def make_row() -> str:
        day = rng.rarely(
            f"{rng.choice(DAYS):%d %b %Y}", "31 Feb 2025", "8 May 2025", ""
        )
        aircraft = rng.rarely(
            f"V12 <a>({rng.choice(['X-ONE', 'X-ONE', 'X-TWO'])})</a>",
            "V12",
            "()",
            "V (X",
        )
        status = rng.rarely(
            f"<b>Landed</b> {make_time()}",
            "Scheduled",
            "Diverted to HUB",
            "LANDED",
            "",
            chance=0.2,
        )
        cells = [
            "",
            "<i></i>",
            f"\n\t{day} ",
            make_airport(),
            make_airport(),
            aircraft,
            rng.choice(["1:05", "26:00", "1:5"]),
        ]
        cells += [
            make_time(),
            make_time(),
            f"{make_time()}<!-- <td> -->",
            '<img alt="a > b">',
            status,
            "Replay",
        ]
        markup = "".join(
            f"<td>{cell}</td>" for cell in rng.rarely(cells, cells[:11], cells[:12])
        )
        return f"<TR CLASS='{rng.rarely('odd data-row', 'data-row-ad', 'banner')}'>{markup}</TR>"

    ignored_table = f'<table id="tbl-datatable"><tbody>{make_row()}</tbody></table>'
    html = (
        f"<!DOCTYPE html><!-- {ignored_table} --><script>shell = `{ignored_table}`</script><table><tbody>{make_row()}</tbody></table>"
        f"<table id=tbl-datatable><thead>{make_row()}</thead><tbody>{''.join(make_row() for _ in range(6))}</tbody>"
        f"<tbody>{make_row()}</tbody></table>{ignored_table}"
    )
    return {
        "page_id": page_id,
        "flight_number": rng.choice(
            ["zz7", "ZZ7", f"ZZ{rng.randrange(45)}", f"y1{rng.randrange(45)}"]
        ),
        "url": "https://tracker.example/",
        "fetched_at": utc(
            rng.choice(["2025-05-28 10:00", "2025-05-28 10:00:30", "2025-05-29 08:00"])
        ),
        "html": rng.rarely(
            html,
            None,
            "",
            "<p>Blocked</p>",
            '<table id="tbl-datatable"></table>' + ignored_table,
        ),
    }
