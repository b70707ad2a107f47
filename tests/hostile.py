"""Small, randomly generated test tables with dirty but schema-valid data.

Times are coarse-grained to produce many ties, keys are orphaned and duplicated, numbers reach the
limits of their types, and a third of the rows in each lap table are duplicates of one lap.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

from tests.building import rows, write_tables

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
NAN, INF = float("nan"), float("inf")

EDGE_CASE_STRINGS = (
    "",
    " ",
    ' Åsa, "Fox" ',
    "line\r\nbreak",
    "\U0001f3c1 flag",
    "null",
    "#1",
    "\\",
)
EDGE_CASE_COMPOUNDS = (
    None,
    "",
    "?",
    "SOFT>HARD",
    " medium ",
    "Hard",
    "inter",
    "\xa0x\t",
    "x" * 13,
)
EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, 0.0, -0.0, 0.5, -3.0, 2.7, 4e9)
EDGE_CASE_MICROS = (
    None,
    0,
    499,
    500,
    -1500,
    999_999_999_499,
    999_999_999_500,
    LONG_MAX,
    -LONG_MAX - 1,
)

DRIVER_CODES = ("QX1", "AAA", "BBB", "CCC", "DDD", "é\U0001f3c1x")
CIRCUITS = ("Port Avelune", "Dune Ring", "Nowhere", None)
# (race id, season, round number). The ids and round numbers span several partition blocks.
STORED_RACES = (
    (-4, 2021, 1),
    (1, 2022, 1),
    (2, 2022, 700_000),
    (3, 2023, 1),
    (4, 2023, 2),
    (450_000, 2023, 5_000_000_000),
    (450_001, 2023, -7),
)
MISSING_RACE_ID = 450_003
FEED_EVENTS = (
    (2023, 1),
    (2023, 5_000_000_000),
    (2023, 3),
    (2023, 4),
    (2023, 5),
    (2024, 1),
)
UNANNOUNCED_EVENTS = ((2023, 2), (2023, 99))
# Just before New York's DST gap (02:00 to 03:00), which must not affect timezone-naive timestamps.
DST_TRANSITION = datetime(2023, 3, 12, 1, 45)


class _RandomDataGenerator(random.Random):
    def spoil(self, value: Any, edge_cases: tuple, probability: float = 0.06) -> Any:
        """Return a random edge case with the given probability, otherwise ``value``."""
        return self.choice(edge_cases) if self.random() < probability else value

    def race(self, num_laps: int) -> Iterator[dict]:
        """Yield clean laps for one race, with one safety car lap and possibly a wet period."""
        first_wet_lap = self.choice((9, 99, 99))
        safety_car_lap = self.randint(3, num_laps)
        for code in DRIVER_CODES:
            compound = self.choice(("SOFT", "MEDIUM", "HARD"))
            tire_life = 0
            for lap in range(1, num_laps + 1):
                if lap == first_wet_lap or (tire_life > 2 and self.random() < 0.18):
                    dry_compound = self.choice(("SOFT", "MEDIUM", "HARD"))
                    compound = "WET" if lap >= first_wet_lap else dry_compound
                    tire_life = 0
                tire_life += 1
                yield {
                    "driver_id": code,
                    "lap_number": lap,
                    "lap_time": 80
                    + tire_life // 3
                    + self.choice((0, 0.125))
                    + 30 * (lap == safety_car_lap),
                    "position": self.randint(1, len(DRIVER_CODES)),
                    "tire_compound": compound,
                    "tire_life": tire_life,
                }


def _generate_stored_laps(rng: _RandomDataGenerator) -> list[dict]:
    laps = []
    for race_id in (*(race[0] for race in STORED_RACES), MISSING_RACE_ID, None):
        error_rate = 0.0 if race_id in (1, 4) else 0.06
        for lap in rng.race(14):
            for _ in range(rng.spoil(1, (0, 2, 3), 2 * error_rate)):
                edge_cases = {
                    "driver_id": (None, "ZZZ"),
                    "lap_number": (0, -2, INT_MAX, INT_MAX - 1, -INT_MAX - 1),
                    "lap_time": (None, 0, -5, 0.001, 999_999.999),
                    "position": (None, 0, -1, INT_MAX),
                    "tire_compound": EDGE_CASE_COMPOUNDS,
                    "tire_life": (None, 0, -1, 90),
                }
                values = {
                    name: rng.spoil(lap[name], edge_cases[name], error_rate)
                    for name in lap
                }
                load_delay = timedelta(minutes=rng.choice((0, 0, 0, 30, 61, 91, 500)))
                laps.append(
                    {
                        **values,
                        "race_id": race_id,
                        "sector1_time": rng.spoil(
                            20, (None, 0, -1, 19.997, 20.004), 0.3
                        ),
                        "sector2_time": None if race_id == 2 else 30,
                        "sector3_time": lap["lap_time"] - 50,
                        "created_at": rng.spoil(DST_TRANSITION + load_delay, (None,)),
                    }
                )
    hot_key_lap = {**laps[0], "race_id": 3, "driver_id": "QX1", "lap_number": 2}
    laps += [
        {**hot_key_lap, "position": rng.randint(1, 3)} for _ in range(len(laps) // 2)
    ]
    rng.shuffle(laps)
    ids = rng.sample(range(-50, 5 * len(laps)), len(laps))
    return [{**lap, "lap_id": lap_id} for lap, lap_id in zip(laps, ids)]


def _generate_race_driver_rows(rng: _RandomDataGenerator) -> Iterator[dict]:
    for race_id in (*(race[0] for race in STORED_RACES), MISSING_RACE_ID, None):
        for code in (*DRIVER_CODES, "ZZZ", None):
            for _ in range(
                50 if (race_id, code) == (3, "QX1") else rng.spoil(1, (0, 2), 0.3)
            ):
                yield {
                    "race_id": race_id,
                    "driver_id": code,
                    "grid_position": (
                        None if code == "DDD" else rng.spoil(3, (None, 0, 1, 5), 0.6)
                    ),
                    "q1_time": rng.spoil(79.5, (None, 0, 78, 81), 0.6),
                    "final_position": rng.spoil(2, (None, 0, 1, 1, 6, INT_MAX), 0.6),
                    "points": rng.choice((None, 0, 0.5, 10, 10, 999.99)),
                    "status": rng.choice((None, "Finished")),
                }


def _generate_feed(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    schedule = rows(
        "year round_number event_name event_format location",
        (2023, 6, "No Entrants", "conventional", "PORT AVELUNE"),
        (2025, 1, None, "testing", None),
        (2023, 5, "n" * 101, "conventional", "Port Avelune"),
        (2023, 4, "port avelune", "sprint", "l" * 101),
    )
    entrants, results, laps = [], [], []
    for year, round_number in (*FEED_EVENTS, *UNANNOUNCED_EVENTS):
        event = {"year": year, "round_number": round_number}
        is_announced = (year, round_number) in FEED_EVENTS and round_number != 5
        for i in range(3 if is_announced else 0):
            schedule.append(
                {
                    **event,
                    "event_name": (
                        rng.choice((None, *EDGE_CASE_STRINGS)) if i else "First Name"
                    ),
                    "event_format": (
                        rng.choice((None, "Conventional")) if i else "conventional"
                    ),
                    "location": rng.choice(("Port Avelune", "Port Avelune ", None)),
                    "session_date": DST_TRANSITION
                    + timedelta(minutes=30, microseconds=i),
                }
            )
        for code in (
            *DRIVER_CODES,
            *DRIVER_CODES,
            "NEW",
            f"N{round_number % 10}",
            "qx1",
            "LONG",
            "",
            None,
        ):
            teams = (
                "Apex Dynamics",
                "apex dynamo",
                "Straße 1",
                "",
                None,
                "t" * 101,
                "Blue Heron",
            )
            driver_numbers = (
                "7",
                " 07 ",
                "+3",
                "-1",
                "7.0",
                "",
                None,
                "9" * 11,
                "7\n",
                "٣",
            )
            entrants.append(
                {
                    **event,
                    "driver_code": code,
                    "full_name": rng.spoil(
                        f"Pilot {code}", (None, "f" * 101, *EDGE_CASE_STRINGS), 0.3
                    ),
                    "team_name": rng.choice(teams),
                    "driver_number": rng.choice(driver_numbers),
                }
            )
            results.append(
                {
                    **event,
                    "abbreviation": rng.spoil(code, ("XXX",)),
                    "position": rng.spoil(
                        float(rng.randint(1, 6)), EDGE_CASE_NUMBERS, 0.3
                    ),
                    "points": rng.choice(
                        (*EDGE_CASE_NUMBERS, 999.994, 999.995, -0.125, 2.675)
                    ),
                    "status": rng.choice((None, "Finished", "s" * 60)),
                }
            )
        for lap in rng.race(10):
            for _ in range(rng.spoil(1, (0, 2, 3), 0.15)):
                laps.append(
                    {
                        **event,
                        "driver_code": rng.spoil(
                            lap["driver_id"], (None, "NEW", "XXX", "N9")
                        ),
                        "lap_number": rng.spoil(
                            float(lap["lap_number"]), EDGE_CASE_NUMBERS
                        ),
                        "lap_time": rng.spoil(
                            int(lap["lap_time"] * 1e6), EDGE_CASE_MICROS, 0.15
                        ),
                        "sector1_time": rng.choice(EDGE_CASE_MICROS),
                        "position": rng.spoil(
                            float(lap["position"]), EDGE_CASE_NUMBERS, 0.2
                        ),
                        "compound": rng.spoil(
                            lap["tire_compound"],
                            EDGE_CASE_COMPOUNDS + EDGE_CASE_STRINGS,
                        ),
                        "tire_life": rng.spoil(
                            float(lap["tire_life"]), EDGE_CASE_NUMBERS
                        ),
                    }
                )
    hot_key_lap = {
        **laps[0],
        "driver_code": "QX1",
        "lap_number": 11.0,
        "compound": "SOFT",
    }
    laps += [
        {**hot_key_lap, "lap_time": 80_000_000 + 1000 * i}
        for i in range(len(laps) // 2)
    ]

    def add_seq_and_duplicates(records: list[dict]) -> list[dict]:
        seq_numbers = rng.sample(range(-5, 3 * len(records)), len(records))
        numbered = [{**record, "seq": seq} for record, seq in zip(records, seq_numbers)]
        return numbered + rng.sample(numbered, len(numbered) // 5)

    feed = {
        "schedule": schedule,
        "entrants": entrants,
        "results": results,
        "laps": laps,
    }
    return {
        f"raw_{name}": add_seq_and_duplicates(records) for name, records in feed.items()
    }


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Generate edge case data for all input tables and write it to ``folder``."""
    rng = _RandomDataGenerator(seed)
    races = [
        {
            "race_id": race_id,
            "season_id": season,
            "round_number": round_number,
            "race_name": rng.choice(("Harbour Cup", *EDGE_CASE_STRINGS[:4])),
            "circuit_name": CIRCUITS[0] if race_id in (3, 4) else rng.choice(CIRCUITS),
            "country": rng.choice((None, "Elsewhere")),
            "race_date": rng.choice((None, date(2023, 5, 7), date(2022, 1, 1))),
        }
        for race_id, season, round_number in STORED_RACES
    ]
    return write_tables(
        folder,
        **_generate_feed(rng),
        races=races,
        lap_times=_generate_stored_laps(rng),
        qualifying_results=_generate_race_driver_rows(rng),
        race_results=_generate_race_driver_rows(rng),
        teams=rows(
            "team_id team_name country",
            ("BLUE_HERON", "Blue Heron", "Elsewhere"),
            ("TWIN", "Blue Heron", None),
        ),
        drivers=rows(
            "driver_id driver_name nationality team_id driver_number",
            ("QX1", "Kim Vale", "Elsewhere", "BLUE_HERON", 99),
            ("AAA", "Kim Vale", None, "TWIN", 0),
            ("BBB", EDGE_CASE_STRINGS[2], None, "GONE", 40),
            ("CCC", "", None, None, 1),
            ("DDD", "Émile\nRay", None, "TWIN", None),
            (DRIVER_CODES[-1], "\U0001f3c1 Lee", None, "TWIN", 7),
        ),
        driver_details=rows(
            "driver_id driver_name nationality date_of_birth",
            ("QX1", "Kim A. Vale", None, "1990-02-28"),
            ("AAA", "K. Vale", "Yonder", "1990-02-30"),
            ("BBB", None, "Yonder", "1990-01-01"),
            ("CCC", "Cy Moor", "y" * 51, "1990-01-01"),
            ("DDD", "Di Ray", "", "1990-1-1"),
            ("NEW", "Noor Ash", "Yonder", "1990-01-01\n"),
            ("zzz", "Nobody", "Yonder", None),
        ),
        circuits=rows(
            "circuit_name length_km corners grip",
            ("Port Avelune", 3.5, 12, 0.9),
            ("Dune Ring", rng.choice((NAN, INF, 0.0)), None, NAN),
        ),
    )
