"""Generate small source tables with a high density of edge cases.

The data is skewed: one card has a third of the payments, and one payment has many duplicates and
sessions. Timestamps tie and fall on window boundaries, and nullable columns are often null. All
rows, including the deliberately malformed files and records, are synthetic.
"""

import random
from decimal import Decimal

from fraudloom.sources import schemas
from tests.support import (
    as_json,
    at,
    make_csv_text,
    make_payment_csv_line,
    make_delivery,
    make_json_text,
)

CARDS = [f"CARD-{number:06}" for number in range(1, 25)]
MERCHANTS = [f"MERCH-{number:05}" for number in range(1, 15)]
CATEGORIES = [
    "retail",
    " Retail ",
    "GAMBLING",
    "jewelry",
    "travel",
    "grocery",
    "café",
    "x",
    "",
]
COUNTRIES = ["US", " us", "US", "DE", "zz", ""]
RESOLUTIONS = [
    "confirmed_fraud",
    " Confirmed_Fraud ",
    "confirmed_fraud",
    "FALSE_ALARM",
    "pending",
]
AMOUNTS = [
    "0",
    "-7.50",
    "0.01",
    "9.99",
    "10",
    "10",
    "10",
    "499.99",
    "500",
    "1000",
    "100000.01",
]
BROKEN_RECORDS = [
    None,
    "",
    "heartbeat",
    '{"txn_id": "TXN-cut',
    '{"txn_id": 17}',
    '{"txn_id": null}',
    '[{"txn_id": "in-a-list"}]',
    '{"txn_id": "with-a-tail"} x',
    "{'txn_id': 'single-quoted'}",
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, *values):
        return None if self.random() < 0.08 else self.choice(values)

    def money(self):
        return self.maybe(
            *map(Decimal, AMOUNTS), Decimal(self.randrange(1, 200_000)) / 100
        )

    def moment(self, days=(0, 1, 2, 31, 62, 190, 191), extra_seconds=(0, 0, 0, 1e-6)):
        offset = self.choice([0, 0, 60, 300, 600, 601, 1200, 6 * 3600, 86_100, 86_399])
        return at(offset + self.choice(extra_seconds), self.choice(days))

    def payment(self, number, txn_time):
        return {
            "txn_id": f"TXN-{number:07}",
            "txn_time": self.maybe(txn_time),
            "card_id": self.maybe(
                *CARDS, *CARDS[:1] * 14, "card-000002", "CARD-999999"
            ),
            "merchant_id": self.maybe(*MERCHANTS[1:], "MERCH00002", ""),
            "amount": self.money(),
            "currency": self.maybe("USD", "eur ", "€", 'a,"b"\r\nc\\'),
            "merchant_category": self.maybe(*CATEGORIES),
            "country": self.maybe(*COUNTRIES),
            "channel": self.maybe("online", " ONLINE", "atm", "tv/box", ""),
            "is_international": self.maybe(True, *[False] * 6),
        }

    def profile(self, number):
        categories = [self.maybe(*CATEGORIES) for _ in range(self.randrange(5))]
        return {
            "customer_id": f"CUST-{number:06}",
            "card_id": f"CARD-{number:06}",
            "age": self.maybe(18, 40, 199),
            "income_bracket": self.maybe("low", " High", "", " ", "declined"),
            "account_age_months": self.maybe(0, 11, 12, 80),
            "avg_monthly_spend": self.maybe(*map(Decimal, ["0", "3.33", "100", "900"])),
            "home_country": self.maybe(*COUNTRIES),
            "typical_categories": self.maybe(categories),
            "credit_limit": self.maybe(500, 9000),
        }

    def report(self, number, txn_ids):
        valid_times = [
            "2025-03-02T10:00:00",
            "2025-03-02 10:00:00",
            "2025-09-20T00:00:00",
        ]
        return {
            "report_id": f"FR-{number:06}",
            "txn_id": self.maybe(*txn_ids),
            "report_time": self.maybe(
                *valid_times, "2025-02-30T10:00:00", "2025-03-02", ""
            ),
            "reported_by": self.maybe("customer", " Bank", "police"),
            "fraud_type": self.maybe(
                "counterfeit", "IDENTITY_THEFT ", "lost/stolen", ""
            ),
            "amount_disputed": self.money(),
            "resolution": self.maybe(*RESOLUTIONS),
        }

    def session(self, number, txn_ids):
        return {
            "session_id": f"DSESS-{number:07}",
            "txn_id": self.maybe(*txn_ids),
            "device_type": self.maybe("mobile", "Mobile ", "mobile", "tv/box"),
            "os": self.maybe("iOS", "ios", "other"),
            "browser": self.maybe("Chrome", "chrome", ""),
            "ip_country": self.maybe(*COUNTRIES),
            "ip_city": self.maybe("Skønim Ferry"),
            "is_vpn": self.maybe(True, False, False),
            "is_known_device": self.maybe(True, True, False),
            "login_attempt_count": self.maybe(0, 1, 3, 4, 250),
        }

    def with_copies(self, rows):
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        )
        self.shuffle(with_duplicates)
        return with_duplicates


def _make_topic_records(gen, batch_payments):
    events = [
        gen.payment(5000 + n, gen.moment((190, 191), (0, 0, 1, 37))) for n in range(260)
    ]
    events += [
        row
        for row in batch_payments
        if row["txn_time"] and row["txn_time"] >= at(days=190)
    ]
    resent = [{**row, "amount": gen.money()} for row in gen.sample(events, 40)]
    edge_cases = [
        '{"txn_id": "bare"}',
        '{"txn_id": "", "amount": "n/a", "timestamp": "soon", "x": [{}]}',
    ]
    values = [*map(as_json, events + resent), *BROKEN_RECORDS, *edge_cases]
    gen.shuffle(values)
    return [
        {
            "topic_partition": gen.choice([0, 0, 1, 2]),
            "record_offset": 3_000_000_000 + offset,
            "arrived_at": at(offset // 3 * 500 + (offset > 200) * 20_000, days=190),
            "record_value": value,
        }
        for offset, value in enumerate(values)
    ]


def _make_transaction_csv(gen):
    valid_times = ["2025-03-01 10:00:00", " 2025-09-02T23:59:59", "2025-09-03 00:00:00"]
    invalid_times = ["2025-02-30 10:00:00", "2025-03-01 10:00:60", "01/03/2025", ""]
    valid_amounts = ["10", " 7.005 ", "+.5", "100000.004", "12."]
    invalid_amounts = ["0.004", "100000.005", "-1", "$5", '"1,5"', "1e2", "", "9" * 45]
    lines = [
        make_payment_csv_line(
            gen.choice([f"TXN-{gen.randrange(560, 640):07}"] * 9 + [" "]),
            gen.choice(valid_times * 6 + invalid_times),
            gen.choice([*CARDS[:4], " CARD-777777", ""]),
            gen.choice(valid_amounts * 5 + invalid_amounts),
            gen.choice(["M1", '"M,""2"""', ""]),
        )
        for _ in range(25)
    ]
    lines += ["", "   ", "too,few", lines[0] + ",resent", lines[1], "#no comment"]
    gen.shuffle(lines)
    return make_csv_text(
        schemas.TRANSACTIONS_SCHEMA, *lines, end=gen.choice(["\n", "\r\n"])
    )


def _make_deliveries(gen, txn_ids, profiles):
    reported_txn_ids = txn_ids[-60:] + [
        f"TXN-{number:07}" for number in range(600, 640)
    ]
    merchants_csv = make_csv_text(
        schemas.MERCHANTS_SCHEMA,
        'M1," Ølu, ""The"" Shop\\ ",Retail ,us,99,1.005,7',
        'M1,back\\slash,,"",unrated,n/a,99999999999',
        "M2,short",
        "",
        end="\r\n",
    )
    devices_csv = make_csv_text(
        schemas.SESSIONS_SCHEMA,
        *[
            f"S{n % 5},T,{device_type},iOS, x ,US,Mür,TRUE,yes,many"
            for n, device_type in enumerate(
                ["mobile", " Mobile ", "tv/box", "", "007", "ü%41=*"]
            )
        ],
        "S9,T,mobile,,,,,False, true,3",
        "S9,T,mobile,,,,,False,true,3,resent",
    )
    files = [
        ("merchant-directory", merchants_csv),
        ("device-fingerprints", devices_csv),
    ]
    files += [
        ("transactions", text)
        for text in ("", make_csv_text(schemas.TRANSACTIONS_SCHEMA))
    ]
    for dataset in ("customer-profiles", "fraud-reports"):
        malformed = [
            '[{"txn_id": "cut"}, {"a',
            '{"txn_id": "bare"}',
            '[{"txn_id": "x"}, 3]',
            "[]",
            "",
        ]
        files += [
            (dataset, text)
            for text in [*malformed, '[{"age": "withheld", "extra": {}}]']
        ]
    for _ in range(5):
        profile_updates = [gen.profile(gen.randrange(15, 30)) for _ in range(6)]
        reports = [
            gen.report(gen.randrange(290, 330), reported_txn_ids) for _ in range(14)
        ]
        reports[0]["chargeback_fee"] = Decimal("15.00")
        files += [
            ("transactions", _make_transaction_csv(gen)),
            ("customer-profiles", make_json_text(*profile_updates, profiles[1])),
            ("fraud-reports", make_json_text(*reports)),
        ]
    name_templates = ["{}.gz", "{}.gz", "_{} ü*.txt", "../{}:[a].gz", ".{}~+.gz"]
    named_files = [
        (dataset, gen.choice(name_templates).format(n), text)
        for n, (dataset, text) in enumerate(files)
    ]
    named_files += [
        (dataset, name, gen.choice([None, ""])) for dataset, name, _ in named_files[-6:]
    ]
    named_files += [("other/set", "", "text"), ("transactions", "never.gz", None)]
    gen.shuffle(named_files)
    return [
        make_delivery(n, *file, day=200 + gen.randrange(4))
        for n, file in enumerate(named_files)
    ]


def make_edge_case_tables(seed=1):
    gen = _EdgeCaseGenerator(seed)
    payments = [gen.payment(number, gen.moment()) for number in range(600)]
    txn_ids = [row["txn_id"] for row in payments]
    foreign_keys = [*txn_ids, *txn_ids[:1] * 150, *["txn-0000003", "TXN-9999999"] * 5]
    profiles = [gen.profile(number) for number in range(1, 22)]
    return {
        "card_transactions": gen.with_copies(payments),
        "customer_profiles": [*profiles, {**gen.profile(90), "card_id": CARDS[2]}],
        "merchant_directory": [
            {
                "merchant_id": merchant_id,
                "merchant_name": gen.maybe(' Ølu, "The" Shop\\'),
                "category": gen.maybe("retail", " Retail", "travel"),
                "risk_score": gen.maybe(1, 5, 99),
            }
            for merchant_id in MERCHANTS[:-1]
        ],
        "fraud_reports": gen.with_copies(
            [gen.report(n, foreign_keys) for n in range(300)]
        ),
        "device_fingerprints": gen.with_copies(
            [gen.session(n, foreign_keys) for n in range(500)]
        ),
        "review_flags": gen.with_copies(
            [
                {
                    "flag_id": number,
                    "txn_id": gen.maybe(*foreign_keys),
                    "flagged_at": gen.maybe(gen.moment()),
                    "rule_id": gen.maybe("RULE-001", "RULE-002", "RULE-003"),
                }
                for number in range(300)
            ]
        ),
        "profile_history": [
            {
                "snapshot_id": number,
                "card_id": gen.maybe(*CARDS[:8]),
                "effective_at": gen.maybe(gen.moment()),
                "avg_monthly_spend": gen.money(),
                "credit_limit": gen.maybe(500, 9000),
            }
            for number in range(150)
        ],
        "transaction_topic": _make_topic_records(gen, payments),
        "consumer_commits": [
            {
                "commit_id": number,
                "consumer_group": gen.choice(["scorer", "Scorer"]),
                "topic_partition": gen.choice([0, 0, 1, 7]),
                "committed_at": at(gen.randrange(-2, 40) * 2500, days=190),
                "committed_offset": 3_000_000_000 + gen.randrange(0, 500, 50),
            }
            for number in range(120)
        ],
        "landing_files": _make_deliveries(gen, txn_ids, profiles),
    }
