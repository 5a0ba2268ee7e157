"""Small edge-case input tables covering nulls, boundary values, ties, duplicates and hot keys.

All values, including the malformed JSON, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import T0, quake, response
from tremorlake.functions.keys import NULL_PLACEHOLDER
from tremorlake.functions.times import DAY_MS, HOUR_MS, to_epoch_ms
from tremorlake.sources.schemas import COORDINATES, FEED_PROPERTIES

COUNTRIES = ["Bel", " bel", "Belmar", "Côte d'Avo", "New Bel", "Dorn", "Darn"]
MAGNITUDE_TYPES = {
    "mw": "moment",
    "MW ": 'a, "quoted" one',
    "ml": " ló\ncal\\",
    "unused": "",
    "x" * 21: "#" * 101,
}

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"features": []}]',
    "<html>Busy</html>",
    "{} {}",
    "{},{}",
    "{'a': 1}",
]
EMPTY_BODIES = ["{}", ' {"features": null}\n', '{"features": []}']

_IDS = [None, "", "e1 ", "E1", "é", "￮", "😀", *[f"e{i}" for i in range(150)]]
_BOUNDARY_DATETIMES = [
    datetime(1600, 1, 2),
    datetime(2015, 1, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2036, 1, 1),
]
_THRESHOLDS_MS = [
    0,
    16_000,
    HOUR_MS,
    6 * HOUR_MS,
    12 * HOUR_MS,
    DAY_MS,
    72 * HOUR_MS,
    30 * DAY_MS,
]
_TIMES = [
    *[None, 0, -1, -1500],
    *[
        to_epoch_ms(boundary) - offset
        for boundary in _BOUNDARY_DATETIMES
        for offset in (0, 1)
    ],
    *[T0 + threshold + offset for threshold in _THRESHOLDS_MS for offset in (0, 0, 1)],
]
_POSITIONS = [
    *[(10.0, 20.0), (10.1, 20.1), (10.3, 20.0), (10.5, 20.4)] * 3,
    *[
        (90.0, 0.0),
        (90.0, 120.0),
        (89.9, -60.0),
        (-90.0, 5.0),
        (0.0, 0.0),
        (-0.1, -0.1),
    ],
    *[(-5.0, 180.0), (-5.0, -180.0), (-5.0, 179.9), (-5.1, -179.9)],
    *[(None, 3.0), (3.0, None), (90.1, 0.0), (0.0, -180.1)],
]
_PLACES = [
    *[
        None,
        "",
        " ",
        ",",
        "Bel",
        "Avo Sea",
        "Avo, Bel,",
        "Avo,\tBel",
        "Dorn, Dorn",
        "DDornorn, Dorn",
        NULL_PLACEHOLDER,
    ],
    *[
        "007 km NNE of Avo, bel ",
        "10km NE of Avo, Dorn",
        "5 km NSEW of , Belmar",
        "5 km ne of Avo, Dirn",
    ],
    *[
        "3 km W off Avo",
        "3 km from Avo,\t, New Bel",
        "1 km S of A\nvo, Côte d'Avo",
        "Avo, Côte d'Avo",
    ],
    *["٣ km N of Avo, Belm😀r", "9" * 30 + " km E of Avo, Elsewhere"],
]
_CHOICES = {
    "updated": [None, -5, T0, T0 + 1, T0 + DAY_MS],
    "mag": [
        None,
        -2.1,
        -2.0,
        -0.0,
        0.0,
        4.99,
        5.0,
        5.0,
        5.5,
        5.5,
        6.0,
        6.99,
        7.0,
        7.0,
        8.0,
        9.0,
        10.0,
        10.1,
    ],
    "depth": [None, -10.0, -9.9, 0.0, 33.3, 299.9, 300.0],
    "mmi": [None, 2.0, 5.5, 7.25],
    "cdi": [None, 3.0, 8.1],
    "felt": [None, -1, 0, 1, 2**31 - 1],
    "sig": [None, 0, 2**31 - 1],
    "nst": [None, 9, 10, 11],
    "gap": [None, 20.0, 180.0, 180.5],
    "rms": [None, 0.1, 0.7],
    "alert": [
        None,
        None,
        "green",
        "yellow",
        "orange",
        "red",
        "RED",
        " red",
        "",
        "purple",
        NULL_PLACEHOLDER,
    ],
    "status": [
        None,
        "reviewed",
        "reviewed",
        "automatic",
        "Automatic",
        "reviewed ",
        "deleted",
    ],
    "tsunami": [None, 0, 0, 0, 1, 2, -1],
    "net": [None, "aa", "aa", "AA", " aa", "bb", ""],
    "magtype": [None, "mw", "Mw", " ml ", "ml\t", "", "é", "B-C", "C"],
    "type": [None, "earthquake", "earthquake", " Earthquake ", "", "A", "A-B"],
    "types": [None, "", ",", ",a,b,", "a, a ,B,,", ",\ta,"],
    "url": [
        None,
        "https://quakes.example/event",
        "https://quakes.example/event",
        "u" * 513,
    ],
}


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "quake_raw": _random_quakes(rng, 600, _IDS[:120]),
        "quake_landing": _random_quakes(rng, 240, _IDS),
        "feed_responses": _responses(rng),
        "ingest_audit": _random_audit_rows(rng),
        "place_replies": _replies(rng),
        "magnitude_types": [
            {"magnitude_type_code": code, "magnitude_type_desc": desc}
            for code, desc in MAGNITUDE_TYPES.items()
        ],
        "countries": [{"country_name": name} for name in COUNTRIES],
    }


def _random_quake(rng: Random, ids: list) -> dict:
    """Generate a raw row with skewed keys: one id and one place each appear in about a third of the rows."""
    latitude, longitude = rng.choice(_POSITIONS)
    aliases = [
        rng.choice([*_IDS[1:], "ghost"]) for _ in range(rng.choice([0] * 8 + [1, 2]))
    ]
    midnight = datetime(2026, 12, rng.choice([1, 19]), tzinfo=UTC)
    return quake(
        rng.choice(["hot", rng.choice(ids), rng.choice(ids)]),
        place=rng.choice(
            ["Hot Trench, Dorn", rng.choice(_PLACES), f"Town {rng.randrange(80)}, Bel"]
        ),
        time=rng.choice(_TIMES),
        latitude=latitude,
        longitude=longitude,
        ids=rng.choice([None, f",{', '.join(aliases)},"]),
        dwh_create_timestamp=midnight - timedelta(microseconds=rng.choice([0, 1])),
        **{name: rng.choice(values) for name, values in _CHOICES.items()},
    )


def _random_quakes(rng: Random, count: int, ids: list) -> list[dict]:
    """Generate raw rows. Rows with the same (id, time, updated) are exact duplicates."""
    revisions = {}
    rows = [_random_quake(rng, ids) for _ in range(count)]
    rows = [
        revisions.setdefault((row["id"], row["time"], row["updated"]), row)
        for row in rows
    ]
    return rows + [rows[0]] * (count // 10)


def _random_feature(rng: Random, day: int) -> dict:
    times = [
        T0 + (day - days_late) * DAY_MS + ms
        for days_late in (0, 1)
        for ms in (0, 999, 1000)
    ]
    row = _random_quake(rng, _IDS) | {"time": rng.choice([None, 0, *times])}
    properties = {
        name: row.get(name.lower()) for name in FEED_PROPERTIES if rng.random() < 0.95
    }
    overrides = rng.choice(
        [
            {},
            {},
            {"mag": 5},
            {"MAG": 1.0},
            {"nested": {"mag": [1]}},
            {"net": "😀" * 10},
            {"": None},
        ]
    )
    coordinates = [*[row[name] for name in COORDINATES], 1][
        : rng.choice([0, 2, 3, 3, 4])
    ]
    feature = {
        "id": row["id"],
        "properties": properties | overrides,
        "geometry": {"coordinates": coordinates},
    }
    return {
        key: None if rng.random() < 0.04 else value
        for key, value in feature.items()
        if rng.random() < 0.96
    }


def _responses(rng: Random) -> list[dict]:
    """Generate feed responses. Days 1 and 5 include failures; days 2 and 7 have only empty responses."""
    responses = [(day, 200, body) for day in (1, 5) for body in MALFORMED_BODIES]
    responses += [(day, 399, body) for day in (2, 7) for body in EMPTY_BODIES]
    for day in (3, 4, 5, 6, 8, 10) * 4:
        payload = {
            "features": [_random_feature(rng, day) for _ in range(rng.randint(1, 25))]
        }
        body = json.dumps(
            payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        responses += [(day, 200, body)] + (
            [(5, None, body), (5, 400, body), (5, 200, body[:-2])] if day == 5 else []
        )
    rng.shuffle(responses)
    return [
        response(
            3 * i,
            fetched_at=datetime(2026, 3, day, 2, i % 2),
            http_status=status,
            body=body,
        )
        for i, (day, status, body) in enumerate(responses)
    ]


def _random_audit_rows(rng: Random) -> list[dict]:
    return [
        {
            "load_id": 2 * i,
            "job_id": rng.choice(["P1", "P1", "p1", None]),
            "source_name": rng.choice(["EARTHQUAKES", "EARTHQUAKES", "TIDES"]),
            "last_query_time": rng.choice(
                [None, datetime(2026, 12, 1), datetime(2026, 3, 8, 2, 30)]
            ),
            "last_updated_time": rng.choice(
                [None, datetime(2026, 3, 8, 2, 30, 1, 999999), datetime(2026, 6, 4)]
            ),
            "new_rows_ingested": rng.choice([None, 0, 2**31 - 1]),
            "status": rng.choice(
                ["SUCCESS", "SUCCESS", "FAILURE", "FAILURE", "FAILURE", "success", None]
            ),
        }
        for i in range(200)
    ]


def _replies(rng: Random) -> list[dict]:
    regions = [
        None,
        "",
        "None",
        "Avo",
        " Avo, Bel",
        "Avo,\t\n",
        "BBelel",
        "Avo,, ",
        "Avo ",
    ]
    well_formed_replies = [
        json.dumps({"response": {"region": region, "country": country}})
        for region in regions
        for country in (None, "", " ", "None", " None ", "Bel", " Bel", "bel")
    ]
    invalid_replies = [
        *MALFORMED_BODIES,
        '{"error": "busy"}',
        '{"response": null}',
        '{"response": {}}',
        well_formed_replies[-1][:-1],
    ]
    return [
        {"reply_id": reply_id, "place": rng.choice(_PLACES), "reply": reply}
        for reply_id, reply in enumerate(well_formed_replies + invalid_replies)
    ]
