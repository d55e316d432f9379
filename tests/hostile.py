"""Generate small adversarial input tables that still satisfy their data contracts.

All data is synthetic, including the passwords, addresses and corrupted text. Uniqueness
constraints hold, required columns are non-null, and redelivered records are exact duplicates.
Within those limits, one hot key holds a third of the rows and values cover the boundary cases.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from quayside.jobs.app import CPU_METRIC, MEMORY_METRIC
from quayside.operators.skew import ROWS_PER_TASK_SETTING

HOT_ID = 7
IDS = [*range(-2, 38), 2**40, -(2**62), 2**62]
NAN, INFINITY = float("nan"), float("inf")
TICK = timedelta(microseconds=1)

NON_ASCII = ["é", "é", "😀", "￮"]
TEXTS = ["", " ", "XA", "xa", "XA ", "null", 'a"b\\c', "1\n2\t", *NON_ASCII, "{}"]
EMAILS = ["a@example.com", "a@b@example.org", "nobody", "@", "", "é@😀"]
STATUSES = [
    "done",
    "done",
    "booked",
    "cancelled",
    "missed",
    "Done",
    "",
    "x' or '1'='1",
    "😀",
]
AMOUNTS = ["0.00", "10.00", "9.99", "-0.01", "25.50", "9999999999.99", "-9999999999.99"]
BALANCES = [
    *[
        "0",
        "-0.5",
        "+7",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "-Infinity",
        " 1",
        "1\n",
        "١",
        "0" * 50 + "1",
    ],
    *[
        "9" * 20,
        "9" * 21,
        "9" * 20 + "." + "9" * 19,
        "-0." + "0" * 18 + "5",
        "1." + "0" * 40,
    ],
]
# Cutoff timestamps the jobs apply to their inputs, plus one inside a daylight saving gap.
BOUNDARY_TIMES = [
    *[
        "2023-07-01",
        "2023-09-01",
        "2023-10-01",
        "2023-11-01",
        "2023-12-01",
        "2024-01-01",
    ],
    *[
        "2024-01-15",
        "2024-02-01",
        "2024-02-15",
        "2024-02-20",
        "2024-03-01",
        "2024-03-10",
    ],
    *[
        "2024-03-10 02:30",
        "2024-03-15",
        "2024-03-20",
        "2024-03-22",
        "2024-03-28",
        "2024-03-29",
    ],
]
OUTLIER_TIMES = [
    "1969-12-31 23:59:59.5",
    "1970-01-01",
    "2001-02-03",
    "2106-02-07 06:28:16",
]
SOURCE_TABLES = ["public.accounts", "public.places", "public.visits"]
OTHER_TABLES = ["private.accounts", "public.Places", "public.coupons", "nowhere", ""]
OTHER_TABLES += ["public.sessions"] * 2

INTEGER_LIMITS = [2**bits for bits in (7, 8, 15, 16, 31, 32, 63, 64)]
INTEGERS = [
    *[
        str(value)
        for limit in INTEGER_LIMITS
        for value in (limit - 1, limit, -limit - 1, -limit)
    ],
    *[
        "-0",
        "+5",
        " 5 ",
        "\t5",
        "5\n",
        "0" * 45 + "5",
        "9" * 45,
        "1.0",
        "1e2",
        "1_0",
        "",
        "-",
        "５",
    ],
]
FLOATS = [
    *[
        "1.5",
        "-0",
        "+1E+2",
        "3.4028235e38",
        "3.5e38",
        "1e309",
        "1e-400",
        "16777217",
        " 0.1 ",
    ],
    *["1.", ".5", "NaN", "Infinity", "1f", "0x10", "1e", ""],
]
UUID = "00000000-0000-4000-8000-00000000abcd"
LANDING_VALUES = {
    **dict.fromkeys(
        ["u8", "u16", "u32", "u64", "i8", "i16", "i32", "i64"], ["1", *INTEGERS]
    ),
    "f32": FLOATS,
    "f64": FLOATS,
    "price": [
        "1.005",
        "-1.005",
        "99999999.994",
        "99999999.995",
        "0." + "4" * 50,
        "1e2",
        "+3",
        "",
    ],
    "flag": ["true", "FALSE", " 1 ", "0", "yes", "t", "01", ""],
    "born_on": [
        *[
            "2024-02-29",
            "2023-02-29",
            "1899-12-31",
            "1900-01-01",
            "2299-12-31",
            "2300-01-01",
        ],
        *["2024-1-1", "2024", "2024-01-01 00:00:00", " 2000-01-01 "],
    ],
    "seen_at": [
        *[
            "2024-03-10 02:30:00",
            "2024-01-01T00:00:00.123456789",
            "1900-01-01 00:00:00.9999999",
        ],
        *[
            "2299-12-31 23:59:59.999999999",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
        ],
        *[
            "2024-01-01 00:00:00Z",
            "2024-01-01 00:00:00.",
            "2024-02-30 00:00:00",
            "2024-01-01",
        ],
    ],
    "uuid": [UUID, UUID.upper(), f" {UUID} ", f"{UUID}\n", UUID.replace("-", ""), ""],
    "grade": ["low", "mid", " high ", "LOW", "low\n", ""],
    "label": TEXTS,
    "scores": [
        *[
            "[1,2,2]",
            "[]",
            " [ 1 ,\nnull ] ",
            "[2147483647,-2147483648]",
            "[2147483648]",
            "[-0]",
        ],
        *[
            "[1.0]",
            "[1e2]",
            '["1"]',
            "[true]",
            "[[1]]",
            "[1,]",
            "[01]",
            "[1] 2",
            "[1]]",
            "[1",
        ],
        *["[1],[2]", "[NaN]", "{}", "null", "1", ""],
    ],
    "attrs": [
        *['{"b":1,"a":null,"B":2}', "{}", '{"😀":1,"\\uffee":2,"":3}', ' { "}" : 1 } '],
        *[
            '{"a":9223372036854775807}',
            '{"a":9223372036854775808}',
            '{"a":1,"a":1}',
            '{"a":1.0}',
        ],
        *[
            '{"a":1,"\\u0061":2}',
            '{"a":"1"}',
            '{"a":{}}',
            "{'a':1}",
            '{"a":1}}',
            "[]",
            "null",
            "",
        ],
    ],
}
SEED_HEADERS = [
    *[
        "zone_code;zone_name;country;tax_rate;valid_from",
        "zone_code;tax_rate;;tax_rate;valid_from",
    ],
    *[
        '\ufeffa;b;"zone_code";tax_rate;valid_from',
        "zone_code;a;b;Tax_Rate;valid_from",
        None,
    ],
]
SEED_FIELDS = [
    ["007", "7", "007", " 7", '"a;b"', '"q""q"', "z1", "z2", "z3", "", '""'],
    ["North", "", '"x;y"', " é ", '""""', "N", "S", 'a"b', '"open', '"a"b'],
    ["XA", "", '""', " "],
    ["7", "", "19.5", "999.99", '"0.07"', "007", "1000", "1.234", "-1", " 7"],
    [
        "2024-02-29",
        "",
        '"1999-12-31"',
        "9999-12-31",
        "1700-01-01",
        "2023-02-29",
        "2024-1-1",
    ],
]


def build_stress_session(spark: SparkSession) -> SparkSession:
    """Create a non-UTC session that forces small tables through the large-table code paths."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


class RandomRowGenerator(random.Random):
    """Random test data generator, with a method named after each input table."""

    def maybe(self, values):
        return None if self.random() < 0.15 else self.choice(values)

    def key(self) -> int:
        return HOT_ID if self.random() < 1 / 3 else self.choice(IDS)

    def ids(self) -> list[int]:
        return [row_id for row_id in IDS if row_id == HOT_ID or self.random() < 0.8]

    def time(self, base_times=BOUNDARY_TIMES + OUTLIER_TIMES) -> datetime:
        offset = self.choice(
            [-TICK, 0 * TICK, 0 * TICK, timedelta(hours=self.randrange(200))]
        )
        return datetime.fromisoformat(self.choice(base_times)) + offset

    def amount(self) -> Decimal | None:
        return self.maybe([Decimal(value) for value in AMOUNTS])

    def with_copies(self, rows: list[dict], *key_columns: str) -> list[dict]:
        rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        return rows + self.sample(rows, len(rows) // 5) + rows[:1] * 30

    def account(self) -> dict:
        return {
            **{
                name: self.maybe(TEXTS)
                for name in ("username", "password", "country", "bio")
            },
            "email": self.maybe(EMAILS),
            "age": self.maybe([-1, 0, 255, 256]),
            "balance": self.maybe(BALANCES),
            "modified_at": self.maybe([self.time()]),
        }

    def place(self) -> dict:
        return {
            "account_id": self.maybe([self.key()]),
            "zone_code": self.maybe(TEXTS),
            "longitude": self.maybe(
                [0.0, 1.0, 0.1 + 0.2, 1e-7, -179.99999999999997, 1e39]
            ),
            "latitude": self.maybe(
                [-90.0, 90.0, 90.000001, 999.0, -1.000005, 99.999995]
            ),
            "is_secret": self.maybe([True, False]),
            "modified_at": self.maybe([self.time()]),
        }

    def visit(self) -> dict:
        return {
            **{name: self.maybe([self.key()]) for name in ("account_id", "place_id")},
            **{name: self.maybe([self.time()]) for name in ("ts", "modified_at")},
            "status": self.maybe(STATUSES),
            "amount": self.amount(),
        }

    def settings(self) -> dict:
        return {"locale": self.maybe(TEXTS), "alerts": self.maybe([True, False])}

    def payload(self, table: str) -> str | None:
        row_factories = {"public.accounts": self.account, "public.places": self.place}
        row = row_factories.get(table, self.visit)()
        if table == "public.sessions":
            row["hits"] = self.maybe([0, -(2**31), 2**31 - 1, 2**31])
        row[self.choice(["channel", "channel", "odd.name `x`", "😀"])] = self.maybe(
            TEXTS
        )
        names = self.sample(
            sorted(row), len(row) - self.choice([0, 0, 1, 2, 3, len(row)])
        )
        whitespace = self.choice(["", "", " ", "\n"])
        members = [
            f"{self.as_json(name)}{whitespace}:{self.as_json(row[name])}"
            for name in names
        ]
        text = f"{whitespace}{{{','.join(members)}}}{whitespace}"
        malformed = [
            None,
            "",
            "null",
            text[: len(text) // 2],
            f"[{text}]",
            text + "}",
            text + text,
        ]
        return text if self.random() < 0.85 else self.choice(malformed)

    def as_json(self, value) -> str:
        if isinstance(value, Decimal):
            return str(value)
        if isinstance(value, datetime):
            value = value.isoformat(timespec="microseconds")
        return json.dumps(value, ensure_ascii=self.random() < 0.5)

    def src_accounts(self):
        return [{"id": account_id, **self.account()} for account_id in self.ids()]

    def src_places(self):
        non_finite_row = {
            "id": 99,
            "longitude": INFINITY,
            "latitude": NAN,
            "is_secret": False,
        }
        return [
            non_finite_row,
            *({"id": place_id, **self.place()} for place_id in self.ids()),
        ]

    def src_visits(self):
        return [
            {"id": visit_id, **self.visit()}
            for visit_id in [*self.ids(), *range(100, 250)]
        ]

    def end_accounts(self):
        return self.src_accounts()

    def end_places(self):
        return self.src_places()

    def end_visits(self):
        return self.src_visits()

    def change_feed(self):
        changes = []
        for lsn in [*self.sample(range(1, 5000), 600), 2**62]:
            table = self.choice(SOURCE_TABLES * 5 + OTHER_TABLES)
            op = self.choice("IUUUD")
            commit_ts = self.time(BOUNDARY_TIMES[9:])
            lag = timedelta(
                seconds=self.choice([-1.5, 0, 0, 60, 60.000001, 86400 * 20])
            )
            change = {
                "lsn": lsn,
                "tx_id": lsn // 3,
                "commit_ts": commit_ts,
                "received_at": commit_ts + lag,
                "source_table": table,
                "op": op,
                "row_id": self.key(),
                "old_id": self.choice([None, self.key()]),
                "new_row": (
                    None if op == "D" and self.random() < 0.8 else self.payload(table)
                ),
                "old_row": self.payload(table),
            }
            changes.append(change)
        return self.with_copies(changes, "lsn")

    def replica_profiles(self):
        versions = [
            {
                "id": self.key(),
                "country": self.maybe(["XA", "XA", "XA", self.choice(TEXTS)]),
                "tier": self.maybe(["trial", "trial", "trial", "Trial", ""]),
                "seats": self.maybe([0, 3, -(2**31), 2**31 - 1]),
                "credit": self.amount(),
                "tags": self.maybe(
                    [[], [None], [self.maybe(TEXTS), "\x7f\x00\b\f\r/"]]
                ),
                "settings": self.maybe([self.settings()]),
                "updated_at": self.maybe([self.time()]),
                "_synced_at": self.time(BOUNDARY_TIMES[4:]),
                "_is_deleted": int(self.random() < 0.25),
                "_version": self.choice(
                    [0, self.randrange(5), self.randrange(200), 2**62]
                ),
            }
            for _ in range(300)
        ]
        return self.with_copies(versions, "id", "_version", "_synced_at")

    def landing_rows(self):
        def make_record(record_id: int) -> dict:
            batch_id = self.key()
            pick_value = self.maybe if batch_id % 2 else itemgetter(0)
            values = {
                name: pick_value(candidates)
                for name, candidates in LANDING_VALUES.items()
            }
            return {"record_id": record_id, "batch_id": batch_id, **values}

        return [make_record(record_id) for record_id in range(-5, 400)]

    def lookup_lines(self):
        def make_line(line_id: int) -> dict:
            text = ";".join(self.choice(values) for values in SEED_FIELDS)
            text = self.choice(
                [text] * 6 + ["", " ", text + ";", text.partition(";")[2]]
            )
            location = {
                "file_name": f"zones{line_id // 50}.csv",
                "line_no": line_id % 50 + 1,
            }
            return {"line_id": line_id, "line_text": text, **location}

        lines = [make_line(line_id) for line_id in range(50 * len(SEED_HEADERS))]
        for first_line, header in zip(lines[::50], SEED_HEADERS):
            first_line["line_text"] = header or first_line["line_text"]
        return lines

    def metric_samples(self):
        container_names = {
            HOT_ID: "warehouse",
            1: "cli",
            2: "cli",
            3: "Warehouse",
            4: None,
        }
        starts = [
            "2024-03-28 22:57",
            "2024-03-28 23:13",
            "2024-03-28 23:57",
            "2024-03-10 01:58",
        ]
        samples = []
        for _ in range(1500):
            container_id = self.choice([*container_names, HOT_ID])
            step = self.randrange(48)
            offset = (
                timedelta(seconds=5 * step) + self.choice([0, 0, 0, 1, -1, 3000]) * TICK
            )
            reading = self.choice(
                [step * 1.5 + 2] * 9 + [0.0, 0.25, -3.0, NAN, INFINITY, None]
            )
            sample = {
                "container_id": container_id,
                "host": "host",
                "container_name": self.maybe([container_names[container_id]]),
                "metric": self.choice([CPU_METRIC] * 4 + [MEMORY_METRIC, "other"]),
                "ts": datetime.fromisoformat(self.choice(starts)) + offset,
                "reading": reading,
            }
            samples.append(sample)
        memory_only = {
            **samples[0],
            "container_id": 5,
            "metric": MEMORY_METRIC,
            "reading": 1e9,
        }
        return self.with_copies([*samples, memory_only], "container_id", "metric", "ts")

    def model_nodes(self):
        names = [f"{self.choice(['m', 'M', '😀', chr(0xFFEE)])}{i}" for i in range(60)]

        def make_node(index: int) -> dict:
            edge_cases = [None, "unknown", names[0], names[0], self.choice(names)]
            deps = self.choices(
                names[:index] * 3 + edge_cases * (1 + index // 9), k=self.randrange(4)
            )
            return {
                "node_id": names[index],
                "project_name": "project",
                "resource_type": "model",
                "enabled": self.maybe([True] * 6 + [False]),
                "tags": self.maybe([[], [], ["PII"], [None], ["a"], [None, "pii"]]),
                "depends_on": names[50:52] if index in (50, 51) else self.maybe([deps]),
            }

        return [make_node(index) for index in range(len(names))]

    def mirror_mappings(self):
        sources = [
            *SOURCE_TABLES * 2,
            *OTHER_TABLES,
            'db."public".""visits"',
            "a.b.public.visits",
        ]
        destinations = [
            "accounts",
            "`db`.`places`",
            "visits",
            "Visits",
            "a.b.visits",
            "a/b=%",
            "",
        ]
        flags = ("do_initial_snapshot", "initial_snapshot_only", "resync")
        return [
            {
                "mapping_id": mapping_id,
                "mirror_name": "mirror",
                "source_identifier": self.choice(sources),
                "destination_identifier": self.choice(destinations),
                **{flag: self.choice([None, True, False]) for flag in flags},
            }
            for mapping_id in range(30)
        ]

    def column_names(self) -> list[tuple[int, str]]:
        names = [
            "id",
            "username",
            "email",
            "bio",
            "Bio",
            "ts",
            "amount",
            "latitude",
            "😀",
            "\uffee",
        ]
        return list(enumerate(self.sample(names, 7), start=1))

    def source_columns(self):
        return [
            {
                "schema_name": table.partition(".")[0],
                "table_name": table.partition(".")[2],
                "column_name": name,
                "ordinal": ordinal,
                "data_type": "text",
                "identity_code": self.maybe("dnfiD"),
            }
            for table in [*SOURCE_TABLES, "private.accounts", "public.unused"]
            for ordinal, name in self.column_names()
        ]

    def declared_columns(self):
        policies = [
            "",
            "full_mask",
            "static_mask",
            "null_mask",
            "domain_mask",
            "domain_mask",
        ]
        models = ["accounts_support", "accounts_public", "accounts_draft"]
        return [
            {
                "table_name": table,
                "column_name": name,
                "ordinal": ordinal,
                "data_type": self.choice(["Nullable(String)", "no such type"]),
                "masking_policy": self.maybe(
                    ["Full_Mask"] if "draft" in table else policies
                ),
            }
            for table in ["accounts", "places", "visits", "a/b=%", "", *models]
            for ordinal, name in self.column_names()
        ]

    def customer(self):
        return [
            {
                "c_custkey": cust_key,
                "c_name": self.maybe(TEXTS),
                "c_mktsegment": self.maybe(TEXTS),
            }
            for cust_key in self.ids()
        ]

    def orders(self):
        return [
            {
                "o_orderkey": order_key,
                "o_custkey": self.maybe([self.key()]),
                "o_orderstatus": self.maybe(["P", "p", "F"]),
                "o_totalprice": self.maybe([1.5, NAN]),
                "o_orderdate": self.maybe([self.time()]),
            }
            for order_key in self.ids()
        ]

    def lineitem(self):
        line_items = [
            {
                "l_orderkey": self.key(),
                "l_linenumber": self.maybe(range(4)),
                "l_returnflag": self.maybe(["A", "N", "R", "a", ""]),
                "l_shipdate": self.maybe([self.time()]),
            }
            for _ in range(150)
        ]
        return line_items + line_items[:20]


TABLES = [
    *["src_accounts", "src_places", "src_visits", "change_feed", "replica_profiles"],
    *["landing_rows", "lookup_lines", "metric_samples", "model_nodes"],
    *["end_accounts", "end_places", "end_visits"],
    *[
        "mirror_mappings",
        "source_columns",
        "declared_columns",
        "customer",
        "orders",
        "lineitem",
    ],
]


def _write_table(
    output_dir: Path, like: str, table_name: str, rows: list[dict]
) -> None:
    schema = pq.ParquetDataset(Path(like, f"{table_name}.parquet")).schema
    pq.write_table(
        pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
    )


def write_adversarial_tables(output_dir: Path, like: str, seed: int = 0) -> str:
    """Write all input tables using the schemas found in ``like``, and return ``output_dir``."""
    generator = RandomRowGenerator(seed)
    for table_name in TABLES:
        rows = getattr(generator, table_name)()
        _write_table(output_dir, like, table_name, generator.sample(rows, len(rows)))
    return str(output_dir)


def write_empty_tables(output_dir: Path, like: str) -> str:
    """Write all input tables with no rows, and return ``output_dir``."""
    for table_name in TABLES:
        _write_table(output_dir, like, table_name, [])
    return str(output_dir)
