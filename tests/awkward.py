"""Synthetic data for a small site network that combines many edge cases.

Site names need special handling in paths and partition directories. Records span midnight, month and year boundaries,
and the hour skipped by daylight saving time. The corrupted text in the logs and files is synthetic.
"""

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta

from tracegrid.variables import DEFAULT_ANALYZER

# Site, inlet height, UTC offset, and the local time at which stored minutes end and new samples begin.
SITE_ROWS = [
    ("plain", 10.0, -6.0, datetime(2024, 2, 29, 23, 52)),
    ("007", None, 5.75, datetime(2024, 3, 10, 1, 55)),
    ("Año nuevo+1", 4.5, -5.5, datetime(2023, 12, 31, 23, 55)),
    ("_a/b:c%41", 7.25, 0.0, datetime(2024, 4, 1, 23, 54)),
    ("uncatalogued", 3.0, -6.0, datetime(2024, 3, 1, 0, 58)),
]
UNREGISTERED_SITE = ("ghost", None, 0.0, datetime(2024, 3, 1, 5, 55))

_HEADER = ["DATE", "TIME", *DEFAULT_ANALYZER.log_variables]
_SHUFFLED_HEADER = [*_HEADER[::-1], "CO", "Cell_°C"]
_MISSING_TOKENS = [
    "NAN",
    "null",
    "N/A",
    "INF",
    "#ERR",
    "-9999",
    "-9.999E+03",
    "-99999.0",
]
_BAD_NUMBERS = [*_MISSING_TOKENS, "1d", "0x10", "1e999", "1,5", "4\x85"]
_BAD_TIMES = [
    "2024-02-30 00:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 00:00:60",
    "2024-3-1 0:0:0",
    "0000-01-01 00:00:00",
]


def _generate_samples(
    rng: random.Random, start: datetime, seconds: int
) -> Iterator[tuple]:
    """Yield (time, species, *readings) at about 2 Hz, with a data gap, a backward clock jump and valve switches."""
    for step in range(2 * seconds):
        if 400 <= step < 560:
            continue
        elapsed = step / 2 - (20 if step >= 900 else 0)
        readings = [
            round(rng.gauss(0.2, 0.01), 4),
            round(rng.gauss(420, 1), 3),
            round(rng.gauss(1.95, 0.002), 5),
            1.5 if step % 700 == 699 else 1.0 + step // 700 % 2,
            round(rng.uniform(0, 2), 3),
        ]
        if rng.random() < 0.1:
            readings[rng.randrange(5)] = rng.choice(
                [None, math.nan, math.inf, -math.inf, -9999.0, -99999.0]
            )
        species = rng.choice([None, 0, 7]) if rng.random() < 0.03 else rng.randint(1, 4)
        yield start + timedelta(seconds=elapsed + 0.25), species, *readings


def _generate_raw_samples(rng: random.Random) -> list[tuple]:
    rows = []
    for site, _, utc_offset, local_start in [*SITE_ROWS, UNREGISTERED_SITE]:
        start = local_start - timedelta(hours=utc_offset)
        # File name, start offset in minutes, duration in seconds, arrival delay in days. The last file backfills a gap.
        files = [
            ("m", 0, 630, 0),
            ("a-again", 4, 100, 3),
            ("z", 15, 150, 1),
            ("old", -3000, 70, 4),
            ("n", 10, 300, 5),
        ]
        for name, start_offset, seconds, delay_days in files:
            arrived_at = datetime(2024, 4, 2) + timedelta(
                days=delay_days, minutes=rng.randrange(100)
            )
            for line_no, (time, *values) in enumerate(
                _generate_samples(rng, start + timedelta(minutes=start_offset), seconds)
            ):
                parsed_time = None if line_no % 97 == 96 else time
                row = (
                    site,
                    f"{site}/{name}.dat",
                    line_no * 111,
                    parsed_time,
                    *values,
                    arrived_at,
                )
                rows += [row] * rng.choice([1] * 20 + [3])
    rows += [rows[0]] * 2000
    rows.append(
        (
            "timeless",
            "timeless.dat",
            1,
            None,
            1,
            0.1,
            None,
            None,
            None,
            None,
            datetime(2024, 4, 2),
        )
    )
    return rows


def _generate_log_text(
    rng: random.Random, start: datetime, header: list[str], delimiter: str, newline: str
) -> str:
    lines = [" \t", delimiter.join(header)]
    for time, *values in _generate_samples(rng, start, 190):
        timestamp = (
            rng.choice(_BAD_TIMES)
            if rng.random() < 0.02
            else time.isoformat(" ", "milliseconds")
        )
        record = dict(zip(_HEADER, [*timestamp.split(), *map(str, values)]))
        record[rng.choice(["CO", "H2O", *"abcdefgh"])] = rng.choice(_BAD_NUMBERS)
        fields = [record.pop(name, "2.5E+00") for name in header]
        malformed_rows = [fields[:-2], [*fields, "extra"], header, [], ["ÿþ\xa0junk"]]
        lines.append(
            delimiter.join(
                rng.choice(malformed_rows) if rng.random() < 0.05 else fields
            )
        )
    return newline.join(lines) + rng.choice(["", newline])


def _generate_raw_logs(rng: random.Random) -> list[tuple]:
    rows = []
    for site_index, (site, _, utc_offset, local_start) in enumerate(
        [*SITE_ROWS, UNREGISTERED_SITE]
    ):
        start = local_start - timedelta(hours=utc_offset)
        layouts = [
            (f"{site}/raw/{start:%Y%m}-a.dat", 0, _HEADER, " ", "\n"),
            (
                f"{site}/raw/a b/_{start:%Y%m} 10:30 [1]{{x}}%20.dat",
                3,
                _SHUFFLED_HEADER,
                " \t ",
                "\r\n",
            ),
            (
                f"elsewhere/.{site_index}/../{start:%Y%m}.dat.gz",
                7,
                _HEADER[:-3],
                "\t",
                "\n",
            ),
            (f"{site}/raw/BackUp/{start:%Y%m}-c.dat", 9, _HEADER, "  ", "\n"),
        ]
        for path, start_offset, header, delimiter, newline in layouts:
            text = _generate_log_text(
                rng, start + timedelta(minutes=start_offset), header, delimiter, newline
            )
            rows.append(
                (
                    path,
                    site,
                    datetime(2024, 4, 2) + timedelta(hours=start_offset // 2 * 2),
                    text,
                )
            )
        for name, text in [
            ("empty", ""),
            ("blank", " \r\n\n"),
            ("note", "pump changed\nok"),
            ("head", "DATE TIME\n"),
        ]:
            rows.append(
                (
                    f"{site}/raw/{start:%Y%m}-{name}.txt",
                    site,
                    datetime(2024, 4, 2),
                    text,
                )
            )
    return rows


def _generate_l0_minutes(rng: random.Random) -> list[tuple]:
    rows = []
    for site_index, (site, height, utc_offset, local_end) in enumerate(
        [*SITE_ROWS, UNREGISTERED_SITE]
    ):
        overlap_start = datetime(2023, 2, 28, 9) + timedelta(hours=utc_offset)
        times = [overlap_start + timedelta(minutes=step) for step in range(1700)]
        times += [local_end + timedelta(minutes=step) for step in range(-200, 3)]
        for step, time in enumerate(times):
            if 300 <= step < 420 or rng.random() < 0.03:
                continue
            co = round(0.27 + 0.08 * math.sin(step / 45) + rng.gauss(0, 0.02), 3)
            co2 = round(
                420 + site_index + 40 * co + rng.gauss(0, 0.3) + 50 * (step % 211 == 0),
                1 + site_index % 4,
            )
            ch4 = (
                1.95
                if 500 <= step < 1400 or site_index == 3
                else round(rng.gauss(1.95, 0.01), 4)
            )
            values = [
                co,
                0.0005,
                co2,
                round(rng.random(), 2),
                ch4,
                -0.0001,
                height,
                1.0,
                round(rng.random(), 3),
            ]
            if rng.random() < 0.05:
                values[rng.randrange(9)] = None
            is_empty = step < 3 or step % 400 < 8 or step >= len(times) - site_index
            rows.append((site, time, *([None] * 9 if is_empty else values)))
    rows.append(("hollow", datetime(2024, 1, 5), *[None] * 9))
    rows += [
        ("sparse", datetime(2024, 1, day, 0, 2), 0.1, *[None] * 8) for day in (1, 4)
    ]
    return rows


def _generate_l1_stored(l0_rows: list[tuple]) -> list[tuple]:
    rows = [
        (site, freq, time, *values[:7])
        for site, time, *values in l0_rows[::7]
        for freq in (1, 5, 60)
        if time.minute % freq == 0
    ]
    unaligned = [("plain", 10, datetime(2023, 2, 28, 23, 57, 30), *[400.0] * 7)]
    orphans = [
        ("plain", 30, datetime(2023, 7, 1), *[None] * 7),
        ("retired", 1, datetime(2020, 1, 1), *[1.0] * 7),
    ]
    return (
        rows
        + rows[::10]
        + [(*row[:5], 1.0, *row[6:]) for row in rows[::15]]
        + unaligned
        + orphans
    )


def _generate_published_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for site, *_ in SITE_ROWS:
        headers_by_file = {
            "2022-03-X_L0_gei.dat": ["Time", *DEFAULT_ANALYZER.l0_variables],
            "2022-01 a.b_L0.dat": ["N2O", "CO_Avg", "Time", "CO_Avg", " H2O", ""],
            "2022-13-X_L0_gei.dat": ["Time", "Height"],
            "2021-01-X_L0_gei_STAT.dat": ["Time", "CO_Avg"],
            "headless_L0.dat": None,
        }
        for name, header in headers_by_file.items():
            lines = {0: "Time,CO_Avg", 5: " ", 7: "2022-03-01 00:00:00,1.0"} | (
                {6: ",".join(header)} if header else {}
            )
            for line_no in rng.sample(range(8, 90), 60):
                time = str(datetime(2022, 3, rng.choice([10, 13]), 2, line_no // 2))
                fields = [
                    (
                        rng.choice([time] * 20 + _BAD_TIMES + [f"{time}.5"])
                        if column == "Time"
                        else rng.choice(
                            [*_BAD_NUMBERS, "", " 1.0", ".5", "+4.1e2", "7", "0.25"]
                        )
                    )
                    for column in header or ["Time"]
                ]
                lines[line_no] = ",".join(
                    rng.choice([fields] * 8 + [fields[:-1], [*fields, "1"], []])
                )
            rows += [(site, name, line_no, line) for line_no, line in lines.items()]
        record_lines = [
            "2020-01-01 00:00:00",
            "2022-03-13 02:44:00",
            "",
            "NaT",
            "2022-01-31 23:59:58.250000",
        ]
        rows += [
            (site, name, *line)
            for name in ("x_record.txt", "x_record_L1.txt")
            for line in enumerate(record_lines)
        ]
    return rows


def with_duplicate_timestamps(samples: list[tuple], n_lines: int) -> list[tuple]:
    """Return the samples plus one extra file whose lines all repeat the timestamp of an existing sample."""
    site, _, _, time, *_, arrived_at = next(
        row for row in samples if row[0] == "plain" and row[3]
    )
    skewed_rows = [
        (
            site,
            "0-stuck.dat",
            i,
            time,
            3,
            0.1,
            400.0 + i % 7,
            1.9,
            1.0,
            None,
            arrived_at,
        )
        for i in range(n_lines)
    ]
    return samples + skewed_rows


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the shuffled rows of every table, keyed by table name."""
    rng = random.Random(7)
    l0_rows = _generate_l0_minutes(rng)
    raw_variables = [*DEFAULT_ANALYZER.log_variables, "Cell_°C", "N2O"]
    variables_by_stage = {
        "raw": raw_variables,
        "L0": DEFAULT_ANALYZER.l0_variables,
        "L1": DEFAULT_ANALYZER.l0_variables,
    }
    disabled_variables = {
        ("007", "raw", "CH4_dry"),
        ("007", "L0", "CO_SD"),
        ("007", "L1", "Height"),
        ("Año nuevo+1", "raw", "species"),
    }
    tables = {
        "raw_logs": _generate_raw_logs(rng),
        "raw_samples": _generate_raw_samples(rng),
        "l0_minutes": l0_rows,
        "l1_stored": _generate_l1_stored(l0_rows),
        "published_lines": _generate_published_lines(rng),
        "ledger": [
            *[("plain", "L0", datetime(2024, 2, 29, 23, 53), 4)] * 2,
            ("plain", "L0", datetime(2023, 3, 1), 9),
            ("plain", "L1", datetime(2023, 3, 20), 5),
            ("007", "L0", None, 1),
            ("Año nuevo+1", "L0", datetime(2024, 5, 1), 2),
            ("_a/b:c%41", "L0", datetime(2024, 4, 1, 23, 54, 30), 2),
            ("_a/b:c%41", "L1", datetime(2024, 5, 1), 3),
            ("retired", "L0", datetime(2020, 1, 1), 1),
            ("retired", "L1", datetime(2020, 1, 9), 1),
            ("unmarked", "L0", None, 1),
        ],
        "hour_reviews": [
            (
                review_id,
                site,
                time.replace(minute=0),
                rng.choice([True, False, False, None]),
            )
            for review_id, (site, time, *_) in enumerate(l0_rows[::50])
        ],
        "sites": [
            (site, height, utc_offset) for site, height, utc_offset, _ in SITE_ROWS
        ]
        + [("timeless", 1.0, 0.0)],
        "site_descriptions": [
            (
                "plain",
                'Peña, "the 100%s Rock"',
                "Shared",
                "19.1",
                "98.6",
                "2300",
                "6.0",
            ),
            ("007", "Łódź 🌍\r\nsecond line", "Shared", None, " 1 ", "", "-5.75"),
            ("Año nuevo+1", "Cape", "Shared", "1", "2", "3", None),
            ("_a/b:c%41", "Flat", None, "1", "2", "3", "0"),
        ],
        "site_variables": [
            (
                site,
                stage,
                rng.randrange(5),
                variable,
                rng.choice(["ppm", "µmol/mol", "‰", None]),
            )
            for site, *_ in SITE_ROWS[:-1]
            for stage, variables in variables_by_stage.items()
            for variable in variables
            if (site, stage, variable) not in disabled_variables
        ],
        "thresholds": [
            (5, "CO_Avg", 5),
            (10, "CO2_Avg", 8),
            (30, "Height", None),
            (60, "CO2_Avg", 55),
            (60, "CO_SD", 61),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
