"""Generate small input tables made up mostly of edge cases.

All people, addresses and numbers are synthetic, and the malformed JSON is intentional. Values are
drawn from small pools so that ties, duplicates and boundary values occur frequently.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

BASE_TIME = datetime(2024, 3, 10, 1, 50)

WRONG_TYPE_VALUES = [
    None,
    "",
    " ",
    7,
    7.5,
    True,
    [],
    {},
    ["x"],
    {"x": 1},
    '{"id": "u1"}',
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"id": "k1"}]',
    '{"id": "k1"',
    '{"id": "k1"} {}',
]
BAD_BODIES = [
    None,
    "",
    "[]",
    "<html>",
    '{"data": [{"id": "k1"}',
    '{"data": []} trailing',
]
BAD_TIMES = [
    "",
    " ",
    "2024",
    "2024-3-1",
    "10-03-2024",
    "31-02-2024 10:00",
    "2024-03-10T10:00:60",
]
NAMES = ["Ann", "ann", "Anne", "Anna ", "Änn", "Jo", "Joe", "Jö😀", "Bo", "ΟΔΟΣ"]
STAGES = ["New", "NEW", "Proposal", "Closed Won", "closed won", "Closed Lost"]
USER_KEYS = [f"u{i}" for i in range(24)]
OFFSET_SECONDS = [-90_000, -901, -600, -301, -300, -299, -1, 0, 0, 1, 150]
RUN_IDS = [1, 2, 3, 5, 6, 7, 8, 10, 11, 12]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self, run_id: int) -> datetime:
        seconds = run_id * 300 + self.pick(OFFSET_SECONDS)
        return BASE_TIME + timedelta(
            seconds=seconds, microseconds=self.pick([0, 0, 0, 250_000])
        )

    def spelt(self, ts: datetime) -> str:
        return self.pick(
            [
                f"{ts.isoformat()}Z",
                f" {ts.isoformat(' ')}\t",
                f"{(ts + timedelta(minutes=330)).isoformat()}+05:30",
                f"{ts - timedelta(hours=8):%Y%m%dT%H%M%S,%f}9-08",
                f"{ts.day}-{ts.month}-{ts.year} {ts.hour}:{ts:%M:%S}",
            ]
        )

    def link(self, keys: list) -> dict:
        return {"name": self.pick([*NAMES, None]), "id": self.pick(keys)}

    def key(self, pool: list[str]):
        key = pool[0] if self.sometimes(1 / 3) else self.pick(pool)
        return self.pick([key] * 8 + [f" {key}\n", key.upper(), 0, "0"])

    def spoilt(self, fields: dict) -> dict:
        retained = {
            name: value for name, value in fields.items() if not self.sometimes(0.04)
        }
        return {
            k: self.pick(WRONG_TYPE_VALUES) if self.sometimes(0.06) else v
            for k, v in retained.items()
        }

    def user(self, run_id: int) -> dict:
        return self.spoilt(
            {
                "id": self.key(USER_KEYS),
                "full_name": self.pick([*NAMES[:2], "", " "]),
                "name": self.pick(NAMES[:2]),
                "email": (
                    "x" * 321
                    if run_id == 5 and self.sometimes(0.1)
                    else "desk@firm.example"
                ),
                "status": self.pick(["active", "Active", "disabled"]),
                "Modified_Time": self.spelt(self.moment(run_id)),
                "Owner": {"id": "w" * 101},
            }
        )

    def record(self, run_id: int) -> dict:
        owner_ids = ["u1", "u1", "u1", *USER_KEYS[:12], "", " u1", "gone", 7]
        fields = {
            "id": self.key([f"k{i}" for i in range(40)]),
            self.pick(["Owner", "Owner", "Contact_Owner", "owner"]): self.link(
                owner_ids
            ),
            "Account_Owner": self.pick([self.link(owner_ids), None]),
            "Created_Time": self.pick(
                [self.spelt(self.moment(0)), "20240229", self.pick(BAD_TIMES)]
            ),
            "Modified_Time": self.spelt(self.moment(run_id)),
            "First_Name": self.pick(NAMES),
            "Last_Name": self.pick(NAMES[:5]),
            "Email": self.pick([" P{}@firm.example", "p{}@firm.example", "p{}"]).format(
                self.random.randrange(60)
            ),
            "Phone": self.pick([5550100 + self.random.randrange(90), "555-0101", "12"]),
            "Title": self.pick(["Buyer", "Clerk"]),
            "Lead_Source": self.pick(["Web", "web", "Fair"]),
            "Mailing_City": self.pick(["Northby", "Southby"]),
            "Email_Opt_Out": self.pick([True, False, "yes"]),
            "Account_Name": self.link(["a1", " a1", "a2", ""]),
            "Contact_Name": self.link(["k0", "k0", "k1", "k2 ", "k3", "nobody"]),
            "Stage": self.pick(STAGES),
            "Type": self.pick(["Pilot", "Renewal"]),
            "Amount": self.pick(
                [100, 100.0, 2.345, -2.345, 0, 1e12, 999999999999.5, "12", 1e-7]
            ),
            "Seats": self.pick([3, "003", -3, 1234567890, 40]),
            "Closing_Date": self.pick(["2024-03-10", "2024-02-30", "2024-3-1", "Q3"]),
            "Tags": self.pick([[], ["b", "a", "b"], ["a", 1, None, ["c"]]]),
            "status": "s" * 101,
            f"a/b~c.$d{run_id // 4}": {"deep": {"er": {"": self.pick([1, "1", {}])}}},
        }
        if run_id in (3, 8) and self.sometimes(0.04):
            fields["Owner"] = {"id": "u1", "name": "😀" * 128}
        elif self.sometimes(0.02):
            fields["id"] = "😀" * 50
        return self.spoilt(fields)

    def text(self, value) -> str:
        if isinstance(value, dict) and self.sometimes(0.5):
            value = dict(reversed(value.items()))
        return json.dumps(
            value, ensure_ascii=self.sometimes(0.5), indent=self.pick([None, 1])
        )

    def stored_records(self, count: int) -> list[tuple]:
        rows = []
        for i in range(count):
            fields = {**self.record(0), "id": f"k{i}"}
            if i >= 100:
                fields["Email"] = "nobody@firm.example"
            payload = (
                self.pick(INVALID_PAYLOADS[1:])
                if self.sometimes(0.06)
                else self.text(fields)
            )
            created_at = self.pick(
                [None, *(BASE_TIME - timedelta(days=d) for d in (0, 90, 91, 400))]
            )
            owner_ids = [
                None,
                "",
                "gone",
                "u1",
                "u1",
                "u1",
                self.pick(USER_KEYS),
                *USER_KEYS[::3],
            ]
            owner_id = self.pick(owner_ids)
            modified_at = self.pick([None, self.moment(0), self.moment(4)])
            name = self.pick([*NAMES[:3], None])
            rows.append(
                (f"k{i}", owner_id, name, created_at, modified_at, payload, BASE_TIME)
            )
        return [row for row in rows if not self.sometimes(0.15)]

    def stored_users(self) -> list[tuple]:
        rows = []
        for i, key in enumerate(USER_KEYS[:-2]):
            manager_ids = [f"u{i + 1}"] * 4 + [self.pick(USER_KEYS), key, f"u{i - 2}"]
            manager_id = self.pick(manager_ids)
            payload = self.text(
                self.spoilt({"id": key, "Reporting_To": self.link([manager_id])})
            )
            status = self.pick(
                ["active", "ACTIVE", "disabled", "disabled", "deleted", None]
            )
            name = self.pick([*NAMES[:2], "", None])
            rows.append((key, name, f"{key}@firm.example", status, payload, BASE_TIME))
        return rows

    def feed(self, make_record, stored_rows: list[tuple]) -> list[tuple]:
        records = [
            json.loads(row[-2])
            for row in stored_rows[:30]
            if row[-2] not in INVALID_PAYLOADS
        ]
        rows = []
        for run_id in [*RUN_IDS[:4], *RUN_IDS[5:], 9]:
            for _ in range(30):
                records.append(
                    self.pick(
                        [make_record(run_id)] * 4
                        + [records[-1], self.pick(records[:30])]
                    )
                )
                payload = (
                    self.pick(INVALID_PAYLOADS)
                    if self.sometimes(0.05)
                    else self.text(records[-1])
                )
                fetched_at = self.moment(run_id - self.pick([0, 600]))
                rows.append((len(rows) * 3 - 20, run_id, fetched_at, payload))
        return self.random.sample(rows, len(rows))

    def body(self, module: str, run_id: int, has_more: bool) -> str:
        make_record, records_key = (
            (self.user, "users") if module == "users" else (self.record, "data")
        )
        records = [
            (
                self.pick(WRONG_TYPE_VALUES)
                if self.sometimes(0.05)
                else make_record(run_id)
            )
            for _ in range(self.random.randrange(7))
        ]
        info = {"more_records": has_more or self.pick([False, False, "true", 1, None])}
        records_value = (
            self.pick(WRONG_TYPE_VALUES) if self.sometimes(0.08) else records
        )
        return self.text(
            {"data": [{"id": "stray"}], records_key: records_value, "info": info}
        )

    def extract(self, run_id: int, module: str) -> list[tuple]:
        """Generate API responses as (page, status, body) tuples in chronological order."""
        last_page = self.random.randint(1, 3)
        responses = []
        for page_no in range(self.pick([0, 1, 1]), last_page + self.pick([1, 1, 3])):
            for _ in range(self.pick([0, 0, 0, 1, 2])):
                status = self.pick([429, 503, None, 200])
                responses.append((page_no, status, self.body(module, 0, True)))
            if self.sometimes(0.04):
                faults = [
                    (500, "{}"),
                    (None, None),
                    (304, ""),
                    (200, self.pick(BAD_BODIES)),
                ]
                responses.append((page_no, *self.pick(faults)))
            elif page_no == last_page and self.sometimes(0.15):
                responses.append((page_no, 204, self.body(module, run_id, True)))
            elif not self.sometimes(0.02):
                responses.append(
                    (page_no, 200, self.body(module, run_id, page_no < last_page))
                )
        return responses

    def replies(self) -> list[tuple]:
        rows = []
        for run_id in [*RUN_IDS, 9]:
            for module in ("Contacts", "Deals", "users", "Odd/Name=1"):
                for extract_id in self.random.sample(
                    range(4), self.pick([0, 1, 1, 2, 2])
                ):
                    for page_no, status, body in self.extract(run_id, module):
                        page_key = (run_id, module, extract_id, page_no)
                        rows.append((len(rows), *page_key, status, BASE_TIME, body))
        rows += self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def requests(self) -> list[tuple]:
        flags = [
            json.dumps({"force_full": value}) for value in (False, "false", 0.0, [], 1)
        ]
        bodies = [None, "{", "[1]", *flags]
        return [
            (
                run_id,
                self.pick(["timer", "http", "adhoc"]),
                BASE_TIME + timedelta(minutes=5 * run_id),
                self.pick([None, None, " Y\t", "no", ""]),
                self.pick(bodies),
            )
            for run_id in RUN_IDS
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table. One hot key accounts for a third of each feed."""
    generator = _EdgeCaseGenerator(seed)
    contacts = generator.stored_records(180)
    deals = generator.stored_records(60)
    users = generator.stored_users()
    return {
        "contacts_raw": contacts,
        "deals_raw": deals,
        "users_raw": users,
        "contact_feed": generator.feed(generator.record, contacts),
        "deal_feed": generator.feed(generator.record, deals),
        "user_feed": generator.feed(generator.user, users),
        "api_pages": generator.replies(),
        "sync_runs": generator.requests(),
        "sync_state": [
            (
                "contacts",
                BASE_TIME + timedelta(minutes=5, microseconds=250_000),
                BASE_TIME,
            ),
            (generator.pick(["deals", "leads"]), None, BASE_TIME),
            ("users", BASE_TIME + timedelta(days=9), BASE_TIME),
        ],
    }
