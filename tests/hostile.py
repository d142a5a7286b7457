"""Generate a small dataset of edge cases and hot keys.

All names, requests and log lines are synthetic test data, and much of the text is deliberately
malformed.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from hireledger.schemas import DEPARTMENTS, HIRES, JOBS, STORED_TABLES, Table
from hireledger.sources.dataset import BACKUPS, EXPORTS, FEED, REJECT_LOG, REQUESTS
from tests.helpers import arrow_table

ALL_TABLES = (
    *STORED_TABLES,
    *BACKUPS.values(),
    *EXPORTS.values(),
    FEED,
    REQUESTS,
    REJECT_LOG,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1
EXTREME_IDS = [
    LOWEST,
    LOWEST + 2,
    -(2**31) - 1,
    -(2**31),
    -1,
    2**31 - 1,
    2**31,
    2**40,
    HIGHEST,
]
START = datetime(2021, 3, 13, tzinfo=timezone.utc)
BROKEN_BATCH = 7

BLANKS = ["", " ", "\t\n", "\xa0", "\x1c", "\x85", "\N{IDEOGRAPHIC SPACE} "]
BAD_INTEGERS = [
    "5.0",
    "1e3",
    "0x1",
    "5_",
    "_5",
    "1__0",
    "--5",
    "+",
    "1 2",
    "\xa05",
    "x'y",
    "\x005",
]
BAD_INTEGERS += [
    "\N{ARABIC-INDIC DIGIT THREE}",
    str(HIGHEST + 1),
    str(LOWEST - 1),
    "9" * 50,
]
NAMES = [
    "Ana Lind",
    "ana  LIND ",
    "Ana Lynd",
    "Ana Lin",
    "Anna Lind",
    "Aana Lind",
    "Naa Lind",
]
NAMES += [
    "Ána Lind",
    "Lind, Ana",
    'Bo "Jr" Ek',
    "Bo\nEk",
    "Bo\r\nEk",
    "Bo\\Ek",
    "𠮷田",
    "吉田",
    "A",
]
NAMES += ["B", "Ｎa", "\N{ZERO WIDTH SPACE}", "null"]
NAMES += ["x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 149]
EDGE_CASE_DATETIMES = [
    *(
        "2021-12-31T23:30:00-05:00",
        "2021-01-01T01:00:00+05:00",
        "2020-12-31T09:30-14:59",
    ),
    *(
        "2022-01-01T14:00:00+14:30",
        "2021-03-31T23:59:59.9999999Z",
        "2021-04-01 00:10-00:30",
    ),
    *(
        "2021-03-14T02:30:00",
        "2021-07-01T00:10+00:30",
        "2020-02-29",
        "1582-10-10T12:00:00Z",
    ),
    *(
        "1900-01-01T00:00:00Z",
        "1969-12-31T23:59:59Z",
        "0002-01-01",
        "9998-12-31T23:59:59-01:00",
    ),
    *(
        "20210727",
        "2021-W30-2",
        "2020W537",
        "2021-07-27Z",
        "2021-07-27T16",
        "2021-07-27\n16:02",
    ),
    *(
        "2021-07-27T16:02:08,5Z",
        "2021-07-27T16:02:08+0530",
        "2021-07-27T16:02:08+15:00",
    ),
    *(
        "2021-02-29",
        "1900-02-29",
        "2021-W53",
        "0000-01-01",
        "2021-7-27",
        "2021-07-27T24:00:00",
    ),
    *(
        "2021-07-27T16:02:60",
        "2021-07-27T16:02:08z",
        " 2021-07-27",
        "2021-07-27\n",
        "27/07/2021",
    ),
]
REASONS = [
    *(
        "job_id -7 does not exist",
        "job_id x does not exist",
        "missing required field: id",
    ),
    *(
        "id value is not a valid integer: 'a: \"b\n'",
        'bad: "x"',
        "id already exists",
        "",
    ),
]


class _RandomValueGenerator(random.Random):
    """Generate mostly valid random values, with frequent duplicates and some malformed ones."""

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def positions(self, count: int) -> list[int]:
        return [LOWEST, HIGHEST, *self.sample(range(-count, 4 * count), count - 2)]

    def hire_id(self) -> int:
        return self.choices(
            [0, self.choice(EXTREME_IDS), self.randrange(1500)], [25, 5, 70]
        )[0]

    def catalog_id(self) -> int:
        return self.choices(
            [1, self.choice(EXTREME_IDS), self.randrange(16)], [33, 4, 63]
        )[0]

    def name(self) -> str:
        generic_name = f"Hire {self.randrange(400)}"
        return self.choices(
            [self.choice(BLANKS), self.choice(NAMES), generic_name], [4, 48, 48]
        )[0]

    def datetime_text(self) -> str:
        if self.chance(0.35):
            return self.choice(EDGE_CASE_DATETIMES + BLANKS)
        if self.chance(0.3):
            return self.choice(
                ["2021-02-12T00:00:00Z", "2021-02-12", "2021-02-12T01:00+01:00"]
            )
        return f"{START + timedelta(hours=self.randrange(-28_000, 15_000)):%Y-%m-%dT%H:%M:%SZ}"

    def arrival(self) -> datetime:
        return START + timedelta(
            hours=6 * self.randrange(80), microseconds=self.randrange(-1, 2)
        )

    def record(self, table: Table) -> list:
        if table is HIRES:
            name_and_datetime = self.name(), self.datetime_text()
            return [
                self.hire_id(),
                *name_and_datetime,
                self.catalog_id(),
                self.catalog_id(),
            ]
        return [
            self.catalog_id() if self.chance(0.5) else self.randrange(40),
            self.name(),
        ]

    def text(self, value: int | str) -> str:
        if isinstance(value, str):
            return value
        variants = [
            f" {value}\t",
            f"{value:+}",
            f"{value:04}",
            f"{value:_}",
            f"\x0b{value}\r\n",
        ]
        edge_cases = [self.choice(variants), self.choice(BAD_INTEGERS + BLANKS)]
        return self.choices([str(value), *edge_cases], [85, 10, 5])[0]

    def fields(self, table: Table) -> list[str]:
        return [self.text(value) for value in self.record(table)]

    def csv_line(self, table: Table) -> str:
        def format_field(field: str) -> str:
            quoted = '"' + field.replace('"', '""') + '"'
            minimally_quoted = quoted if set(field) & set(',"\r\n') else field
            variants = [minimally_quoted, quoted, field, quoted + "x", quoted[:-1]]
            return self.choices(variants, [85, 10, 3, 1, 1])[0]

        fields = self.fields(table)
        if self.chance(0.12):
            fields = (fields + ["extra, field", ""])[: self.randrange(8)]
        bom = "\N{ZERO WIDTH NO-BREAK SPACE}" if self.chance(0.02) else ""
        return bom + ",".join(map(format_field, fields))

    def json_value(self, value: int | str):
        if self.chance(0.01):
            return self.choice(
                [None, "", 5.5, "1e3", "true", [1], {"id": 1}, 12, HIGHEST + 1]
            )
        if isinstance(value, int) and abs(value) < 2**50 and self.chance(0.2):
            return self.choice(
                [float(value), f" {value} ", f"{value:_}.00", value % 2 == 0]
            )
        return value

    def request(self, request_id: int) -> tuple:
        table = self.choices(STORED_TABLES, [15, 10, 75])[0]
        records = [
            dict(zip(table.columns, map(self.json_value, self.record(table))), ID="x")
            for _ in range(self.randrange(6))
        ]
        body = json.dumps({"records": records}, ensure_ascii=self.chance(0.5))
        invalid = [
            None,
            "",
            "null",
            body[:-1],
            body + "x",
            json.dumps(records),
            '{"records": {}}',
        ]
        invalid += [
            json.dumps({"records": [*records, value]}) for value in (7, None, [], "{}")
        ]
        target = table.name.upper() if self.chance(0.03) else table.name
        arrived_at = self.arrival()
        return (
            request_id,
            arrived_at,
            target,
            self.choice(invalid) if self.chance(0.12) else body,
        )

    def log_line(self) -> str:
        values = [self.json_value(value) for value in self.record(HIRES)]
        variants = [
            self.fields(HIRES),
            dict(zip(HIRES.columns, values)),
            values[:4],
            "text",
            None,
        ]
        entry = {
            "timestamp": (
                self.arrival().isoformat() if self.chance(0.8) else self.datetime_text()
            ),
            "table": self.choices(
                [HIRES.name, JOBS.name, "unreadable", 5], [85, 9, 3, 3]
            )[0],
            "record": self.choices(variants, [45, 45, 6, 2, 2])[0],
            "reason": self.choice([*REASONS, None]),
        }
        line = json.dumps(entry)
        return self.choices([line, line[:40], line + line, "", "[]"], [90, 3, 3, 2, 2])[
            0
        ]

    def stored(self, table: Table) -> list[tuple]:
        id_pool = [*range(1, 900)] if table is HIRES else [*range(2, 14)]
        ids = self.sample(id_pool, len(id_pool) * 2 // 3) + self.sample(EXTREME_IDS, 7)
        return [(id_, *self.record(table)[1:]) for id_ in {1, *ids}]

    def earlier(self, table: Table, stored_rows: list[tuple]) -> list[tuple]:
        current_by_id = {row[0]: row for row in stored_rows}

        def make_backup_row(row: tuple) -> tuple:
            pairs = zip(row, current_by_id.get(row[0], row))
            return tuple(old if self.chance(0.1) else new for old, new in pairs)

        return [make_backup_row(row) for row in self.stored(table)]

    def feed(self) -> list[tuple]:
        records = []
        for seq in self.positions(1200):
            batch_id = 0 if self.chance(0.33) else self.randrange(25)
            fields = [
                None if self.chance(0.01) else field for field in self.fields(HIRES)
            ]
            if batch_id == BROKEN_BATCH:
                fields[-1] = ""
            records.append((seq, batch_id, self.arrival(), *fields))
        # Each person reappears under the next ID, linking these records into one duplicate chain.
        for step in range(120):
            fields = (
                str(5000 + (step + 1) // 2),
                f"Chained {step // 2}",
                "2021-05-05",
                "1",
                "1",
            )
            records.append((10_000 + step * 37 % 120, 99, self.arrival(), *fields))
        duplicates = self.choices(records, k=100) + records[5:6] * 600
        return self.sample(records + duplicates, len(records) + len(duplicates))


def tables(seed: int) -> dict[Table, list[tuple]]:
    """Generate rows for every table in the dataset."""
    rng = _RandomValueGenerator(seed)
    data = {table: rng.stored(table) for table in STORED_TABLES}
    data |= {BACKUPS[table]: rng.earlier(table, data[table]) for table in STORED_TABLES}
    for catalog in (DEPARTMENTS, JOBS):
        data[EXPORTS[catalog]] = [
            (line_no, rng.csv_line(catalog)) for line_no in rng.positions(40)
        ]
    files = [
        "b.csv",
        "a/b c%.csv",
        "_hidden",
        "",
        "Ｎ.csv",
        "𠮷.csv",
        "B.csv",
        "long" * 80,
    ]
    data[EXPORTS[HIRES]] = [
        (line_no, rng.choice(files), rng.csv_line(HIRES))
        for line_no in rng.positions(1200)
    ]
    data[FEED] = rng.feed()
    data[REQUESTS] = [rng.request(request_id) for request_id in rng.positions(400)]
    for size in (1000, 1001):
        jobs = [{"id": 100 + i % 900, "job": f"Job {i}"} for i in range(size)]
        body = json.dumps({"records": jobs})
        data[REQUESTS].append((5000 - size, rng.arrival(), JOBS.name, body))
    data[REJECT_LOG] = [(line_no, rng.log_line()) for line_no in rng.positions(600)]
    return data


def write_dataset(folder: Path, data: dict[Table, list[tuple]]) -> str:
    """Write every table as Parquet; tables missing from ``data`` are written empty."""
    for table in ALL_TABLES:
        pq.write_table(
            arrow_table(table, data.get(table, [])), folder / f"{table.name}.parquet"
        )
    return str(folder)
