"""Small edge-case input tables with low-cardinality values, so ties, duplicates and nulls are common.

All merchants, accounts and malformed fields are synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

MISSING_VALUES = [None, "", "NA", "N/A", "NULL", "null", "NaN", "None"]
BLANK_VALUES = [" ", "\t\n", "\xa0", "\u3000 "]

BAD_DATES = [
    "2025-02-29",
    "31/01/2025",
    "1/31/2025",
    "2025-03-09 02:30:00",
    "2025-03",
    "soon",
]
BAD_AMOUNTS = ["$1,200.50", "(4.50)", "12,50", "12.00d", "inf", "1e30", ".", "١٢"]
AMOUNTS = [
    "10",
    "10.00",
    "+1e1",
    "10.005",
    "-10",
    "0",
    "25.5",
    "-25.50",
    "100",
    "100.004",
    "200.01",
]
CATEGORIES = [
    "Food",
    " FOOD",
    "dining out",
    "Shopping",
    "fuel/tolls",
    "kid's",
    "АПТЕКА",
    "旅行",
    " ",
]
SPEND_TYPES = [
    "Necessary",
    "Avoidable",
    "Avoidable",
    "Uncategorized",
    "avoidable",
    " Necessary",
]
DESCRIPTIONS = [
    "ACME MART #0412",
    "ACME MART FUEL #7",
    "acme mart.com",
    "POS *NOODLE BAR",
    "MILO'S OUTLET",
    "the milos shop",
    "CITY PWR AUTOPAY",
    "CITY PWRÉ",
    "WIRE OUT 55",
    'Café Ørn, "the usual"',
    "UNKNOWN\xa0 VENDOR #1",
    " unknown vendor #2\n",
    "C\\O DESK\r\nBACK DOOR 🎁",
    "#77",
    "BP 12",
]

MERCHANT_RULES = [
    ("ACME MART(?! FUEL)", "Groceries", "Necessary"),
    ("ACME MART FUEL|\\bBP\\b", "Gas", "Necessary"),
    ("ACME MART\\.COM", "Shopping", "Avoidable"),
    ("POS \\*NOODLE|CAFÉ ØRN", "Dining Out", "Avoidable"),
    ("MILO'?S", "Shopping", "Avoidable"),
    ("CITY PWR\\b", "NA", "Necessary"),
    ("WIRE", "Transfer", "Uncategorized"),
    ("NEVER SEEN", "Travel", "Avoidable"),
]

_START_TIME = datetime(2025, 1, 1)
_NUM_MONTHS = 17


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    ledger_rows = _generate_ledger_rows(rng)
    return {
        "ledger_txns": ledger_rows,
        "card_a_lines": _generate_statement_lines(rng, ledger_rows),
        "card_b_lines": _generate_statement_lines(rng, ledger_rows),
        "upload_files": _generate_uploads(rng, ledger_rows),
        "review_decisions": _generate_decisions(rng, ledger_rows),
        "merchant_rules": make_rule_rows(MERCHANT_RULES)[::-1],
        "catalog_rules": make_rule_rows(
            [("\\w+ VENDOR", "Cash", "Avoidable"), *MERCHANT_RULES[:0:-1]]
        ),
        "ledger_rules": [
            {
                **rule,
                "rule_id": rule_id,
                "ledger_id": rng.choice([0, 1, 99]),
                "priority": rule_id % 3,
            }
            for rule_id, rule in enumerate(
                make_rule_rows([*MERCHANT_RULES[1:], ("mart", "Own", "Avoidable")] * 2)
            )
        ],
    }


def make_rule_rows(rules):
    """Build rule table rows from (pattern, category, spend type) tuples given in priority order."""
    columns = ("priority", "rule_pattern", "category", "spend_type")
    return [
        dict(zip(columns, (priority, *rule)))
        for priority, rule in enumerate(rules, start=1)
    ]


def _sample_with_edge_cases(rng, default, edge_cases, share=0.06):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_timestamp(rng):
    return _START_TIME + timedelta(days=15 * rng.randrange(36))


def _generate_export_row(rng, ledger_id):
    month = rng.randrange(_NUM_MONTHS)
    txn_date = f"{2025 + month // 12}-{month % 12 + 1:0{rng.choice([1, 2])}}-{rng.choice([1, 4, 5])}"
    amount = _sample_with_edge_cases(
        rng, rng.choice(AMOUNTS), [f"{rng.lognormvariate(4, 2):.2f}"], share=0.3
    )
    return {
        "ledger_id": ledger_id,
        "txn_date": _sample_with_edge_cases(
            rng, txn_date, [f"\u3000{txn_date} ", *BAD_DATES, *MISSING_VALUES]
        ),
        "description": _sample_with_edge_cases(
            rng, rng.choice(DESCRIPTIONS), MISSING_VALUES + BLANK_VALUES
        ),
        "amount": _sample_with_edge_cases(
            rng, amount, [f"\xa0{amount}\t", *BAD_AMOUNTS, *MISSING_VALUES]
        ),
        "category": _sample_with_edge_cases(
            rng, rng.choice(CATEGORIES), [" NA", *MISSING_VALUES]
        ),
        "spend_type": _sample_with_edge_cases(
            rng, rng.choice(SPEND_TYPES), MISSING_VALUES + BLANK_VALUES, share=0.4
        ),
        "account": rng.choice([None, "NA", "card", "card "]),
        "bank_ref": rng.choice([None, None, "R1", "R2"]),
    }


def _generate_ledger_rows(rng):
    rows = [
        _generate_export_row(rng, rng.choice([0, 0, 0, 1, 1, 2, -3, 4, 5]))
        for _ in range(1200)
    ]
    rows += [
        _generate_export_row(rng, ledger_id)
        for ledger_id in range(20, 32)
        for _ in range(ledger_id - 18)
    ]
    rows += rng.choices(rows, k=150) + [{**row, "bank_ref": "R3"} for row in rows[:40]]

    def make_bill(ledger_id, txn_date, amount):
        return {
            "ledger_id": ledger_id,
            "txn_date": txn_date,
            "amount": amount,
            "category": "Housing",
        }

    rows += [make_bill(1, "2025-06-01", "700")] * 300
    rows += [make_bill(2, "1970-01-01", "5"), make_bill(4, "2099-12-31", "5")]
    rows += [
        make_bill(10, "2025-01-01", "50"),
        make_bill(11, "never", "50"),
        make_bill(12, "2025-01-01", "-50"),
    ]
    rows += [make_bill(13, "2025-01-01", "50"), make_bill(13, "2025-02-01", "-50")]
    rows += [
        make_bill(14, f"2025-{m}-{d}", "10.10")
        for m in range(1, 13)
        for d in range(1, 3 + m % 3)
    ]
    rent_rows = [
        make_bill(15 + day % 2, f"2025-01-{day}", "900") | {"description": "RENT"}
        for day in range(1, 32)
    ]
    rows += [*rent_rows, rent_rows[0] | {"category": "Travel"}]
    txn_ids = rng.sample(range(-50, 5000), len(rows))
    return [
        {**row, "txn_id": txn_id, "loaded_at": _random_timestamp(rng)}
        for txn_id, row in zip(txn_ids, rows)
    ]


def _generate_statement_lines(rng, ledger_rows):
    purchases = ledger_rows[:60] + [
        _generate_export_row(rng, rng.choice([0, 1, 99])) for _ in range(40)
    ]
    return [
        {
            **rng.choice(purchases),
            "line_id": line_id,
            "statement_id": rng.randrange(3),
            "memo": rng.choice(["gift, wrapped", *MISSING_VALUES]),
            "received_at": _random_timestamp(rng),
        }
        for line_id in rng.sample(range(1000), 400)
    ]


def _generate_uploads(rng, ledger_rows):
    header = "date,description,amount,category"
    texts = [
        None,
        "",
        "\ufeff\r\n",
        header,
        "date,amount\n1,2",
        f'{header}\n"cut',
        f"{header}\n,,,,",
    ]
    texts += [
        f'{header}\n2025-1-1,5" nails,1,Food',
        f"{header},amount,note\n\n2025-1-1\n2025-1-1,,3,x,4\n",
    ]
    files = [(1, text) for text in texts]
    for ledger_id in [0, 1, 99] * 4:
        columns = [
            *header.split(","),
            *rng.sample(["spend_type", "account", "bank_ref"], rng.choice([0, 3])),
        ]
        rng.shuffle(columns)
        candidate_rows = [
            row for row in ledger_rows[:30] if row["ledger_id"] == ledger_id
        ]
        candidate_rows += [_generate_export_row(rng, ledger_id) for _ in range(10)]
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(
            buffer,
            columns,
            extrasaction="ignore",
            quoting=quoting,
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        writer.writerows(
            {**row, "date": row["txn_date"]}
            for row in rng.choices(candidate_rows, k=25)
        )
        files.append((ledger_id, rng.choice(["", "\ufeff"]) + buffer.getvalue()))
    return [
        {
            "file_id": file_id,
            "ledger_id": ledger_id,
            "received_at": _random_timestamp(rng),
            "csv_text": text,
        }
        for file_id, (ledger_id, text) in enumerate(files + files[-3:])
    ]


def _generate_decisions(rng, ledger_rows):
    txn_ids = [None, 999_999, *[row["txn_id"] for row in ledger_rows[:80]]]
    decisions = [
        {
            "decision_id": decision_id,
            "txn_id": rng.choice(txn_ids),
            "decision": _sample_with_edge_cases(
                rng, rng.choice(["fix", "fix", "remove"]), ["FIX", None], share=0.2
            ),
            "category": rng.choice(CATEGORIES + MISSING_VALUES),
            "spend_type": rng.choice(SPEND_TYPES + MISSING_VALUES + BLANK_VALUES),
            "decided_at": _START_TIME + timedelta(seconds=rng.randrange(3)),
            "received_at": _random_timestamp(rng),
        }
        for decision_id in range(200)
    ]
    return rng.sample(decisions + decisions[:30], 230)
