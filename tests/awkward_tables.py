"""Small synthetic test tables that cover the edge cases their schemas allow.

They include nulls in every nullable field, duplicate rows, control characters, numeric boundary
values, and timestamps in a daylight-saving gap and before 1970. The data is also skewed: one host,
one session, one socket and one timestamp each account for about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# US Pacific time skips from 02:00 to 03:00 on this date (start of daylight saving time).
START_TIME = datetime(2025, 3, 9, 0, 30)

HOSTS = ["gw-1"] * 5 + [
    None,
    "",
    " gw-1",
    "GW-1",
    "é",
    "\U0001f600",
    "\uffee",
    "a\nb",
    "a/b",
    "a",
]
PROGRAMS = ["web", "web", "b/", "auth", None, "", "${HOST}", "100%s"]
SOURCES = ["s_app", "s_app", "s_relay", "s_tcp", "S_APP", "", None]
TAGS = [
    None,
    [],
    [None],
    ["b", "a", "b", None, ""],
    ["relayed", "Relayed"],
    ["\U0001f600", "\uffee"],
]
NUMBERS = [
    *(
        "0",
        "-0",
        "+7",
        "007",
        "128",
        "1",
        "3",
        "-3MB",
        "2Ki",
        "12gib",
        "5b",
        "5001",
        "999999999999",
        "1000000000000",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "9223372036854775807",
        "-9223372036854775808",
    ),
    *(
        "9223372036854775808",
        "9007199254740992Ki",
        "1.5G",
        "4i",
        "-",
        " 5",
        "5 ",
        "5\n",
        "٣",
        "1e3",
        "",
        None,
    ),
]
TEXTS = [
    *(
        None,
        "",
        " \t",
        "12 ab",
        "٣ é",
        "42",
        "a<b>&amp;\"c'",
        "two\nlines failed",
        "a\rb",
        "nul\x00 \x1f sep",
    ),
    *(
        "%s ${HOST}",
        "it took 15 ms and 16 ms",
        "key= rest",
        "key=a\x1fb rest",
        "key=v",
        "opt",
        "opt x",
    ),
    *("dup 1 2", "dup 1", "a\xa0b 1\x0bc"),
    *(
        "login ok for ann from 10.0.0.1 port 22",
        "login ok for bob from 10.0.0.2 port x",
        "ab " * 2000,
    ),
    *["login failed for stranger eve from 10.0.0.1 port 22: no"] * 8,
    *["login failed for stranger from 10.0.0.2 port 1"] * 2,
    '1.1.1.1 "GET /a? HTTP/1.1" 503 - 5ms',
    '1.1.1.\x1f "PUT /a?b=\x1f HTTP/1.0" 200 999999999999 999999999ms\nmore',
    '1.1.1.1 "GET /a HTTP/1.1" 200 1000000000000 5ms',
    '1.1.1.2 "GET /a HTTP/1.1" 404 12 7ms',
]
FIELD_VALUES = {
    "session": ["kiosk", "kiosk", "s1", "S1", "s2", " ", "", None],
    "user": ["ann", "Ann", "${session}", " ", "", None, None],
    "job": ["j1", "j2", "j3", "j4", "j5", ""],
    "parent": ["j1", "j2", "j3", "j4", "j5", "gone", None],
    "volume": ["/", "/var", ""],
    "release": ["1.0", "2.0", "", None],
    **dict.fromkeys(["bytes", "used", "total"], NUMBERS),
}
RARE_NAMES = [
    *(
        None,
        "",
        "USER",
        "HOST",
        "MESSAGE",
        "DATE",
        "@message",
        "origin",
        "label",
        "client",
        "field",
        "value",
        "maybe",
    ),
    *(
        "app.",
        "app.region",
        "app.HOST",
        "app.origin",
        "app.secret",
        "app.secrets.x",
        "apps",
        "app_x",
    ),
    *("\uffee", "\U0001f600"),
    *(
        ".eventv1.",
        ".eventv1.host",
        ".eventv1.type",
        ".eventv1.message",
        ".eventv1.@timestamp",
        ".eventv10.x",
    ),
]
PATTERN_FILE = [
    *(
        "WORD [A-Z]+",
        "N x",
        "\t N \t[0-9]+",
        "# N y",
        "",
        "LONELY  ",
        "n [0-9]",
        "A#B b ",
    ),
    *(
        "ANY [^ ]*",
        "PEER %{ANY:client} port %{N}",
        "DEEP (%{PEER:a:b})|%{N}",
        "ODD %{a-b}",
    ),
    *(
        "LOOP %{BACK}",
        "BACK %{N}%{LOOP}",
        "LOST %{NOWHERE}",
        "OPEN (a",
        "$1 \\\\%{N}\\$",
    ),
]
PATTERN_LINES = [
    ("custom", "WORD [a-z]+"),
    *(("directory", line) for line in PATTERN_FILE),
]
RULES = [
    ("main", "%{LOOP}", ["never"]),
    ("main", "^login %{WORD:user} for .* from %{PEER}", ["auth", None, "auth"]),
    ("main", "^key=%{ANY:user}( %{WORD:value})?", None),
    ("main", "^opt(?: %{ANY:session})?$", []),
    ("main", "^dup %{N:client}(?: %{N:client})?", ["dup"]),
    ("main", "%{OPEN}", []),
    ("main", "^login failed|^a.b$", ["hidden"]),
    ("main", "^$", ["empty"]),
    ("trial", "^login failed|^a.b$", ["first"]),
    ("trial", "^$", ["still empty"]),
    ("trial", "HTTP/%{N:}", ["web"]),
    ("trial", "%{LOST}", []),
]
DESTINATIONS = [
    ("topic", ["s_app", "s_app", None], "events", None, "${HOST}", 8, None, True),
    (
        "topic",
        ["s_tcp", ""],
        "a/b=c é",
        "${user}${DATE}$${}${",
        "${session}",
        3,
        None,
        True,
    ),
    ("topic", ["s_relay"], "events", "", "", 1, None, False),
    ("topic", ["s_app"], "spread", None, None, 4, None, False),
    ("topic", ["s_app"], "", None, "${HOST}", 4, None, True),
    ("topic", ["s_app"], "narrow", None, "${HOST}", None, None, False),
    ("socket", ["s_app", "s_tcp"], None, None, None, 5, None, False),
    ("socket", ["s_relay"], "x", "${a${HOST}}", None, 2, "publish", False),
    ("socket", ["s_app"], "x", None, None, 1, "request", False),
    ("socket", ["s_app"], "x", None, None, -1, "publish", False),
    ("socket", ["s_app"], "x", None, None, 2, "", False),
    ("file", None, "x", None, None, None, None, True),
    ("File", ["s_app"], "x", None, None, None, None, False),
]
LISTING_LINES = [
    "1 0.5 100 200 init",
    " 2\t10\x0b30\f40\rsh  -c x ",
    "3 4,2 1.2g - web",
    "4 1. 1000000000000 5 init\r",
    "5 .5 100 1 é",
    *(f"{pid} 0 100 1 cmd{pid}" for pid in range(6, 12)),
]
MALFORMED_JSON_DOCS = [
    *(None, "", "[]", "null", '"x"', "1"),
    *('{"HOST": "a"', '{"HOST": "a"} x', '{"a": 1},{"b": 2}', "{'HOST': 'a'}"),
]

_INT_COLUMNS = {"freq_s", "attempt", "width", "partition_no"}


def write_tables(folder: Path, seed: int = 0) -> None:
    generator = _RandomDataGenerator(seed)
    tables = {
        "log_messages": [
            generator.message(msg_id)
            for msg_id in generator.sample(range(-50, 5000), 700)
        ],
        "stored_docs": generator.with_copies(
            [generator.document(doc_index) for doc_index in range(200)]
        ),
        "socket_frames": [
            generator.socket_frame(frame_id)
            for frame_id in generator.sample(range(1000), 300)
        ],
        "probe_results": generator.with_copies(
            [generator.poll(poll_id) for poll_id in range(400)]
        ),
        "process_listings": generator.with_copies(
            [generator.listing(sample_id) for sample_id in range(80)]
        ),
        "timer_runs": [generator.timer_run(run_id) for run_id in range(40)],
        "partition_outages": generator.with_copies(generator.outages()),
        "pattern_lines": _build_numbered_rows(
            "line_id origin line_text file_name",
            [(*line, "base") for line in PATTERN_LINES],
        ),
        "match_rules": _build_numbered_rows("rule_id ruleset pattern_text tags", RULES),
        "destinations": _build_numbered_rows(
            "dest_id dest_name driver sources target template key_template width socket_type acked",
            [("output", *row) for row in DESTINATIONS],
        ),
    }
    tables["delivery_attempts"] = generator.with_copies(
        generator.attempts(tables["log_messages"])
    )
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        target_fields = [
            field.with_type(pa.int32()) if field.name in _INT_COLUMNS else field
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(target_fields)), folder / f"{name}.parquet")


def _build_numbered_rows(columns: str, rows: list[tuple]) -> list[dict]:
    return [
        dict(zip(columns.split(), (row_id, *row)))
        for row_id, row in enumerate(rows, start=1)
    ]


class _RandomDataGenerator(random.Random):
    def moment(self) -> datetime:
        seconds = self.choice(
            [
                7200,
                self.randrange(40_000),
                5 * self.randrange(20) + self.choice([0, 0.999999]),
            ]
        )
        return START_TIME + timedelta(seconds=seconds)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 2)
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def message(self, msg_id: int) -> dict:
        names = self.choices(list(FIELD_VALUES), k=self.randrange(12)) + self.choices(
            RARE_NAMES, k=self.randrange(4)
        )
        pairs = [
            {
                "name": name,
                "value": self.choice(
                    FIELD_VALUES.get(name, ["x", '"\n', " ", "", None])
                ),
            }
            for name in names
        ]
        return {
            "msg_id": msg_id,
            "recvd": self.moment(),
            "stamp": self.choice(
                [
                    None,
                    self.moment(),
                    datetime(1969, 12, 31, 23, 59, 58, 500_000),
                    datetime(2024, 12, 25),
                ]
            ),
            "source": self.choice(SOURCES),
            "host": self.choice(HOSTS),
            "program": self.choice(PROGRAMS),
            "pid": self.choice(NUMBERS),
            "facility": self.choice(["user", None]),
            "severity": self.choice(["info", "err", None]),
            "message": self.choice(TEXTS),
            "tags": self.choice(TAGS),
            "pairs": self.choice([pairs] * 8 + [None, [None, *pairs, None]]),
        }

    def document(self, doc_index: int) -> dict:
        dates = [
            "1741487400",
            "0",
            "99",
            "9999999999",
            "10000000000",
            "-1",
            "",
            "Mar  9",
            5,
            {"$date": 1},
            None,
        ]
        fields = {
            "DATE": self.choice(dates),
            "HOST": self.choice([*HOSTS, ["a"]]),
            "host": "x",
            "relay": {"SOURCE": "y"},
        }
        fields |= {
            name: self.choice(["x", "", "1", "null", '{"a"', 1, 1.5, True])
            for name in ("SOURCE", "PROGRAM", "PID")
        }
        doc = json.dumps(
            dict(self.sample(list(fields.items()), self.choice([0, 5, 7, 7]))),
            ensure_ascii=doc_index % 2 == 0,
        )
        return {
            "object_id": f"id{doc_index}",
            "doc": (
                MALFORMED_JSON_DOCS[doc_index]
                if doc_index < len(MALFORMED_JSON_DOCS)
                else f" {doc}\n"
            ),
        }

    def socket_frame(self, frame_id: int) -> dict:
        socket = self.choice(["hub", "hub", "a", "", "endless"])
        fragments = self.choices(
            ["ab", "é", "\r", " "] + ["\n", "\r\n"] * (socket != "endless"),
            k=self.randrange(5),
        )
        payload = self.choice(["".join(fragments)] * 9 + [None])
        return {
            "frame_id": frame_id,
            "recvd": self.moment(),
            "socket": socket,
            "payload": payload,
        }

    def poll(self, poll_id: int) -> dict:
        kinds = ["string", "number", "number", "table", "boolean", None]
        entries = [
            {
                "name": name,
                "kind": self.choice(kinds),
                "value": self.choice(NUMBERS + [str(poll_id)] * 30),
            }
            for name in self.choices(
                ["rx_bytes", "rx_bytes", "tx_bytes", "MESSAGE", "message", "", None],
                k=self.randrange(6),
            )
        ]
        return {
            "poll_id": poll_id,
            "monitor_id": self.choice([1, 1, 2, 3, poll_id]),
            "polled": self.moment(),
            "host": self.choice(HOSTS),
            "probe": "traffic",
            "freq_s": self.choice([None, 0, -5, 1, 30, 2**31 - 1]),
            "kind": self.choice(kinds + ["table"] * 8),
            "scalar_text": self.choice(["up", "", None]),
            "entries": self.choice([entries] * 5 + [None, [None, *entries]]),
            "error_text": self.choice([None] * 8 + ["", "timed out"]),
        }

    def listing(self, sample_id: int) -> dict:
        body = self.choices(
            LISTING_LINES * 4 + ["", "1 2 3 4 ", "1 2"], k=self.randrange(12)
        )
        text = "\n".join(["9 9 9 9 header", *body]) + self.choice(
            ["", "\n", "\n", "\n\n"]
        )
        listing = self.choice([text] * 12 + [None, "", "\n"])
        return {
            "sample_id": sample_id,
            "polled": self.moment(),
            "host": self.choice(HOSTS),
            "listing": listing,
        }

    def timer_run(self, run_id: int) -> dict:
        started = self.moment()
        seconds = (
            9000 if run_id == 0 else self.choice([-30, 0, 9.999999, 10, 61.5, 300])
        )
        return {
            "run_id": run_id,
            "started": started,
            "stopped": started + timedelta(seconds=seconds),
            "freq_s": 1 if run_id == 0 else self.choice([None, 0, -1, 7, 2**31 - 1]),
            **{
                name: self.choice([None, "", 'é"\n'])
                for name in ("host", "message", "host_override", "program_override")
            },
            "tags": self.choice(TAGS),
        }

    def outages(self) -> list[dict]:
        intervals = [
            (
                "events",
                partition,
                START_TIME + timedelta(seconds=10),
                START_TIME + timedelta(seconds=30),
            )
            for partition in range(8)
        ]
        intervals += [
            (
                self.choice(["events", "other"]),
                self.randrange(-1, 10),
                self.moment(),
                self.moment(),
            )
            for _ in range(40)
        ]
        intervals.append(("events", 7, START_TIME + timedelta(seconds=7200), None))
        return [
            dict(zip(("topic", "partition_no", "down_from", "down_until"), interval))
            for interval in intervals
        ]

    def attempts(self, messages: list[dict]) -> list[dict]:
        return [
            {
                "msg_id": msg_id,
                "dest_id": dest_id,
                "attempt": attempt,
                "attempted": self.moment(),
                "outcome": self.choice(
                    ["success", "error", "error", "drop", "Success"]
                ),
                "error_text": self.choice([None, "", "refused"]),
            }
            for msg_id in [message["msg_id"] for message in messages[:300]] + [99_999]
            for dest_id in self.sample([1, 2, 5, 7, 404], 2)
            for attempt in self.sample(
                [-1, 0, 1, 2, 3, 63, 64, 65, 1000], self.randrange(4)
            )
        ]
