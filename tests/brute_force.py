"""Brute-force Python reference implementations of the analyses that can't be expressed in SQL."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import product
from math import asin, cos, floor, radians, sin, sqrt

from tests.support import latest_events, is_on_globe
from tremorlake.functions.times import DAY_MS, HOUR_MS


def haversine_km(a: dict, b: dict) -> float:
    d_lat, d_lon = (radians(a[name] - b[name]) for name in ("latitude", "longitude"))
    haversine = (
        sin(d_lat / 2) ** 2
        + cos(radians(a["latitude"]))
        * cos(radians(b["latitude"]))
        * sin(d_lon / 2) ** 2
    )
    return 2 * 6371 * asin(min(1, sqrt(haversine)))


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {other for node in frontier for other in neighbours[node]}
            - component
        ):
            component = component | frontier
        result.append(component)
        unvisited -= component
    return result


def _valid_events(rows: list[dict]) -> list[dict]:
    return [
        row
        for row in latest_events(rows)
        if is_on_globe(row) and None not in (row["time"], row["mag"])
    ]


def _is_nearby(a: dict, b: dict) -> bool:
    return abs(a["time"] - b["time"]) <= 12 * HOUR_MS and haversine_km(a, b) <= 30


def aftershock_families(rows: list[dict]) -> list[tuple]:
    events = sorted(_valid_events(rows), key=lambda event: event["time"])
    lineage = {}
    times = [event["time"] for event in events]
    for event in events:
        earlier = events[
            bisect_left(times, event["time"] - 12 * HOUR_MS) : bisect_left(
                times, event["time"]
            )
        ]
        equal_or_larger = [other for other in earlier if other["mag"] >= event["mag"]]
        if candidates := [
            (-other["time"], other["id"])
            for other in equal_or_larger
            if _is_nearby(event, other)
        ]:
            parent = min(candidates)[1]
            lineage[event["id"]] = (parent, lineage[parent][1], lineage[parent][2] + 1)
        else:
            lineage[event["id"]] = (None, event["id"], 0)
    family_sizes = Counter(root for _, root, _ in lineage.values())
    return [
        (event_id, parent, root, depth, family_sizes[root])
        for event_id, (parent, root, depth) in lineage.items()
    ]


def decluster_catalog(rows: list[dict]) -> list[tuple]:
    mainshocks_by_day, roles = defaultdict(list), []
    for event in sorted(
        _valid_events(rows),
        key=lambda event: (-event["mag"], event["time"], event["id"]),
    ):
        day = event["time"] // DAY_MS
        if main := next(
            (main for main in mainshocks_by_day[day] if _is_nearby(main, event)), None
        ):
            roles.append(
                (
                    event["id"],
                    main["id"],
                    "foreshock" if event["time"] < main["time"] else "aftershock",
                )
            )
        else:
            roles.append((event["id"], event["id"], "mainshock"))
            for nearby_day in (day - 1, day, day + 1):
                mainshocks_by_day[nearby_day].append(event)
    return roles


def event_alias_groups(rows: list[dict]) -> list[tuple]:
    ids = {row["id"] for row in rows} - {None}
    edges = [
        (row["id"], alias.strip(" "))
        for row in rows
        for alias in (row["ids"] or "").split(",")
    ]
    groups = components(
        [(event_id, event_id) for event_id in ids]
        + [(a, b) for a, b in edges if a is not None and b]
    )
    return [
        (event_id, min(group & ids), len(group & ids), len(group))
        for group in groups
        for event_id in group & ids
    ]


def seismic_zones(rows: list[dict]) -> list[tuple]:
    def wrap_column(column: int) -> int:
        return (column + 720) % 1440 - 720

    events = filter(is_on_globe, latest_events(rows))
    cells = Counter(
        (min(floor(4 * row["latitude"]), 359), wrap_column(floor(4 * row["longitude"])))
        for row in events
    )
    dense = {
        cell for cell, count in cells.items() if count * len(cells) >= cells.total()
    }
    edges = [
        ((y, x), (y + dy, wrap_column(x + dx)))
        for y, x in dense
        for dy, dx in product((-1, 0, 1), repeat=2)
    ]
    zones = [
        (zone, sum(map(cells.get, zone)))
        for zone in components(edge for edge in edges if edge[1] in dense)
    ]
    return [
        (*cell, cells[cell], *min(zone), len(zone), total)
        for zone, total in zones
        for cell in zone
    ]
