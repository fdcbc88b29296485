"""A small test study in which nearly every row is an edge case. All data, including the corrupt text, is synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from cytotally.schema import EXPORT_COLUMNS

HEADER = ",".join(EXPORT_COLUMNS)

_SUBJECTS = [
    "hot",
    "Hot",
    "hot ",
    "",
    "𝔰1",
    "￮2",
    "o'neil",
    *(f"s{index:02}" for index in range(70)),
]
_PROJECTS = ["p1", "p1", "p1", 'p2, arm "B"', "Größe", "P1", "all"]
_SAMPLE_DAYS = [0, 0, 0, 0, -14, 3, 4, 7, 7, 10, 11, 14, 17, 28, 31, 400]
_EDGE_CASE_COUNTS = [
    (0, 0, 0, 0, 0),
    (1, -1, 0, 0, 0),
    (-1, 0, 0, 0, 0),
    (1, 1, 1, 1, 1),
    (2, 2, 2, 2, 2),
    (1, 2, 0, 0, 0),
    (-1, 3, 0, 0, 0),
    (1, 799, 0, 0, 0),
    (201, 19_799, 0, 0, 0),
    (-1, 40_000, 30_000, 20_000, 10_000),
    (5 * 10**9, 10**10, 7, 3 * 10**9, 1),
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "NA",
    "#N/A N/A",
    " ",
    "na",
    " 12",
    "12 ",
    "+12",
    "0012",
    "12.0",
    "12.",
    "-0",
    "12.5",
    "1,204",
    "<50",
    "1e3",
    "\t12",
    "12\n",
    "４２",
    ".0",
    "9223372036854775808",
    "0" * 30 + "7",
]


def _generate_counts(rng: random.Random) -> tuple:
    return (
        rng.choice(_EDGE_CASE_COUNTS)
        if rng.random() < 0.25
        else tuple(rng.randint(20, 90) for _ in range(5))
    )


def _generate_attributes(rng: random.Random) -> tuple:
    return (
        rng.choice(
            ["melanoma"] * 9
            + ["healthy", "healthy", "Melanoma", "melanoma ", "mélanome", "MÉLANOME"]
        ),
        rng.choice([-1, 0, 999, *range(40, 60)]),
        rng.choice("MMMFFUm"),
        rng.choice(["miraclib"] * 9 + ["none", " miraclib"]),
        rng.choice(["yes", "no"] * 5 + ["unknown", "unknown", "Yes", "partial"]),
    )


def _generate_sample(rng: random.Random) -> tuple:
    subject = "hot" if rng.random() < 0.33 else rng.choice(_SUBJECTS)
    subject_sample = f"{subject}-{rng.randint(1, 9)}"
    shared_sample = rng.choice(
        [
            f"tube{rng.randint(1, 40)}",
            'a,"b"',
            "a\\b",
            "𝔱ube",
            "￮ube",
            "a name of over fifteen",
        ]
    )
    sample_type = rng.choice(["PBMC"] * 10 + ["tumor", "tumor", "pbmc", "PBMC "])
    return (
        subject,
        shared_sample if rng.random() < 0.06 else subject_sample,
        sample_type,
        rng.choice(_SAMPLE_DAYS),
        *_generate_counts(rng),
    )


def _generate_export_row(rng: random.Random, dirt: float) -> list:
    subject, sample, *measurement = _generate_sample(rng)
    subject = subject if rng.random() < 0.8 else f"new{rng.randint(1, 12)}"
    row = [
        str(value)
        for value in (
            rng.choice(_PROJECTS),
            subject or "x",
            *_generate_attributes(rng),
            sample,
            *measurement,
        )
    ]
    return [
        rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < dirt else value
        for value in row
    ]


def _generate_export_file(rng: random.Random) -> str:
    columns = [*EXPORT_COLUMNS, "notes"]
    rng.shuffle(columns)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    writer = csv.DictWriter(
        buffer, columns, quoting=quoting, lineterminator=line_ending
    )
    writer.writeheader()
    for _ in range(rng.randint(0, 12)):
        notes = rng.choice(["", 'said "redo",\n\nthen fine', "rack\\"])
        writer.writerow(
            dict(zip(EXPORT_COLUMNS, _generate_export_row(rng, dirt=0.01)), notes=notes)
        )
    return rng.choice(["", "﻿", "\n", "﻿\r\n"]) + buffer.getvalue()


def _generate_export_files(rng: random.Random) -> list[tuple]:
    record = "p1,f1,melanoma,50,M,miraclib,,t1,PBMC,0,1,2,3,4,5"
    contents = [
        None,
        "",
        "\n\r\n",
        HEADER,
        f"{HEADER}\n{record}",
        f"{HEADER}\n{record}\n,f1,,,,,yes,t2,PBMC,7,1,2,3,4,5\n",
        f"{HEADER}\n{record}\n,f2,,,,,yes,t2,PBMC,7,1,2,3,4,5\n{record},6\n",
        f"{HEADER}\n{record},\n",
        f"{HEADER}\n{record[:-4]}",
        f"{HEADER},notes\n{record}\r\n{record},\n",
        f"{HEADER},age\n{record},old\n",
        f"{HEADER.replace('sex', 'Sex')}\n{record}\n",
        f"{HEADER}\n \n",
        *(_generate_export_file(rng) for _ in range(24)),
    ]
    file_ids = rng.sample(range(-9, 200), len(contents))
    arrival_time = datetime(2025, 1, 1, tzinfo=UTC)
    file_names = ["run.csv", "_hidden.csv", "../up [1]*.gz", "größe 5%+.csv"]
    return [
        (file_id, rng.choice(file_names), arrival_time, content)
        for file_id, content in zip(file_ids, contents)
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    messages = []
    for message_id in rng.sample(range(-20, 900), 300):
        sent_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=rng.randint(0, 96))
        delay = rng.choice(
            [timedelta(hours=hours) for hours in (-2, 1, 24, 70)]
            + [timedelta(days=1, microseconds=1)]
        )
        fields = [
            None if rng.random() < 0.03 else value
            for value in (sent_at - delay, *_generate_sample(rng))
        ]
        messages.append((message_id, sent_at, *fields))
    return messages + rng.choices(messages, k=60)


def make_sparse_tables(non_responder_counts: tuple) -> dict[str, list[tuple]]:
    """A study too small for most statistics: one sample each of a responder, a non-responder and an unknown."""
    subjects = {
        "yes": (1, 2, 3, 4, 5),
        "no": non_responder_counts,
        "unknown": (1, 1, 1, 1, 1),
    }
    return {
        "projects": [(name, f"project {name}") for name in subjects],
        "patients": [
            (i, name, "melanoma", 50 + i, "M", "miraclib", name)
            for i, name in enumerate(subjects)
        ],
        "treatments": [
            (i, name, "tube", "PBMC", 0, *counts)
            for i, (name, counts) in enumerate(subjects.items())
        ],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables with key skew, orphaned subjects, non-positive totals, ties, duplicates and corrupt text."""
    rng = random.Random(seed)
    patients = {subject: _generate_attributes(rng) for subject in _SUBJECTS[:-3]} | {
        "unsampled": _generate_attributes(rng)
    }
    patients["hot"] = ("melanoma", 58, "M", "miraclib", "yes")
    samples = [_generate_sample(rng) for _ in range(600)]
    samples += rng.choices(samples, k=30) + [
        ("s01", "flat", "marrow", day, 1, 1, 1, 1, 1) for day in range(6)
    ]
    export = [_generate_export_row(rng, dirt=0.03) for _ in range(400)]
    export += [
        ["p1", subject, *map(str, (*_generate_attributes(rng), *rest))]
        for subject, *rest in samples[:60]
    ]
    export += rng.choices(export, k=20)

    def with_ids(rows: list) -> list[tuple]:
        return [
            (row_id, *row)
            for row_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
        ]

    return {
        "projects": [
            (subject, rng.choice(_PROJECTS))
            for subject in _SUBJECTS[:-5] + _SUBJECTS[-2:]
        ]
        + [("-", "idle")],
        "patients": with_ids(
            [(subject, *attributes) for subject, attributes in patients.items()]
        ),
        "treatments": with_ids(samples),
        "cell_counts": with_ids(export),
        "count_files": _generate_export_files(rng),
        "sample_feed": _generate_feed(rng),
        "saved_cohorts": [
            (
                f"{rng.choice(['c', 'C', 'é', '𝔠', "it's"])} {index}",
                rng.choice([None, None, "melanoma", "healthy"]),
                rng.choice([None, "miraclib"]),
                rng.choice([None, None, "PBMC", "tumor", "plasma"]),
                rng.choice([None, None, 0, 7, -14]),
                rng.choice([None, None, "M"]),
                rng.choice(
                    [None, None, ["yes", "no"], ["yes", None, "yes"], [None], []]
                ),
            )
            for index in range(70)
        ],
    }
