"""Small test tables covering edge cases. All customers and corrupted text are synthetic.

The data is skewed: one customer, one record, one file and one model run each make up about a third of their table.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from keepline.schemas import RECORD_FIELDS

HEADER = ",".join(RECORD_FIELDS)
START = datetime(2024, 3, 1)

_ADD_ONS = (
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
)
CODES = {
    "gender": ["Female", "Male"],
    **dict.fromkeys(
        ("partner", "dependents", "phoneservice", "paperlessbilling", "churn"),
        ["Yes", "No"],
    ),
    "multiplelines": ["Yes", "No", "No phone"],
    "internetservice": ["Fibre", "Copper", "No"],
    **dict.fromkeys(_ADD_ONS, ["Yes", "No", "No internet"]),
    "contract": ["Monthly", "12 months", "24 months"],
    "paymentmethod": ["Direct debit", "Card, recurring", "Paper invoice"],
}
_DIRTY_TEXT = [
    None,
    "",
    " ",
    "yes",
    " Yes",
    "NO\N{NO-BREAK SPACE}",
    "\tmonthly",
    'say "hi"',
    "a'b\\c",
    "x" * 5000,
]
_DIRTY_TEXT += [
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Y}",
    "\N{GRINNING FACE}",
]
_DIRTY_TOTALS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1,204.50",
    "$3",
    "1e999",
    "1d",
    "0x10",
    "\t5",
    "٣",
]
_DIRTY_TOTALS += [" 12.5 ", "-4", "+.5", "7.", "1E3", "900000"]


def _maybe_corrupt(rng, value, dirty_values, probability=0.06):
    return rng.choice(dirty_values) if rng.random() < probability else value


def make_raw_record(rng, customer_id):
    record = {name: rng.choice(values) for name, values in CODES.items()}
    tenure = rng.randrange(40)
    charges = rng.randrange(80, 480) / 4
    record["churn"] = (
        "Yes"
        if rng.random() < (0.65 if record["contract"] == "Monthly" else 0.08)
        else "No"
    )
    record = {
        name: _maybe_corrupt(rng, value, _DIRTY_TEXT, 0.03)
        for name, value in record.items()
    }
    return record | {
        "customerid": _maybe_corrupt(
            rng, customer_id, [None, "", " ", customer_id.lower(), f" {customer_id}"]
        ),
        "seniorcitizen": _maybe_corrupt(rng, rng.randrange(2), [None, 2, -1]),
        "tenure": _maybe_corrupt(rng, tenure, [None, -1, 0, 999, 2**31 - 1]),
        "monthlycharges": _maybe_corrupt(
            rng,
            charges,
            [None, math.nan, math.inf, -math.inf, 0.0, -250.0, 5000.0],
            0.1,
        ),
        "totalcharges": _maybe_corrupt(
            rng, f"{tenure * charges:.2f}", _DIRTY_TOTALS, 0.2
        ),
    }


def to_csv_line(record, fields=RECORD_FIELDS, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        record.get(name) for name in fields
    )
    return buffer.getvalue()


def _random_customer_id(rng):
    return "C-HOT" if rng.random() < 1 / 3 else f"C-{rng.randrange(150):03}"


def _random_timestamp(rng):
    """Pick from a few timestamps over five months, so ties are common. March 31 is a DST transition in Europe."""
    return START + timedelta(
        days=rng.choice([0, 1, 30, 31, 45, 100, 125]),
        hours=2,
        microseconds=rng.randrange(6),
    )


def _make_extracts(rng):
    reversed_fields = RECORD_FIELDS[::-1]
    file_specs = [
        ("a.csv", 200, HEADER, RECORD_FIELDS),
        ("a.csv", 200, HEADER.upper(), RECORD_FIELDS),
        ("a.csv", 503, "Service resting", RECORD_FIELDS),
        (
            "b/ä 1.csv",
            399,
            ",".join(f'" {name} "' for name in reversed_fields),
            reversed_fields,
        ),
        ("", 200, f'"Note, ""free""",{HEADER}', ("note", *RECORD_FIELDS)),
        ("twice.csv", 200, f"{HEADER}, Churn", (*RECORD_FIELDS, "churn")),
        (
            "short.csv",
            200,
            "customerID,Monthly Charges,,big",
            ("customerid", "monthlycharges", "note", "big"),
        ),
        ("open.csv", 200, f'"{HEADER}', RECORD_FIELDS),
        ("headless.csv", 200, "", ("customerid",)),
        ("gone.csv", 400, HEADER, RECORD_FIELDS),
        ("no lines.csv", 200, HEADER, None),
    ]
    files, lines = [], []
    for file_id, (name, status, header, fields) in enumerate(file_specs):
        files.append(
            dict(
                file_id=file_id,
                file_name=name,
                fetched_at=START,
                http_status=status,
                header_line=header,
            )
        )
        for _ in range(0 if fields is None else 150 if file_id == 1 else 30):
            record = make_raw_record(rng, _random_customer_id(rng)) | {
                "big": rng.choice([1, 2**31, -(2**63)])
            }
            record["tenure"] = _maybe_corrupt(
                rng, record["tenure"], [" 7 ", "+3", "1.0", "many", 2**31], 0.03
            )
            csv_line = to_csv_line(
                record, fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            )
            malformed_lines = [
                "",
                " ",
                header,
                csv_line[:25],
                f"{csv_line},",
                f'"{csv_line}',
                f'x"y{csv_line}',
                f'""z{csv_line}',
            ]
            lines += [
                dict(
                    file_id=file_id,
                    line_text=_maybe_corrupt(rng, csv_line, malformed_lines, 0.15),
                )
            ] * rng.choice([1, 1, 1, 2])
    lines.append(dict(file_id=99, line_text="of,no,known,fetch"))
    return files, [
        line | {"line_id": 3 * index - 40} for index, line in enumerate(lines)
    ]


def _make_silver_records(rng):
    duplicate_record = make_raw_record(rng, "") | {
        "tenure": 3,
        "monthlycharges": 70.0,
        "churn": "Yes",
    }
    records = [
        duplicate_record if index % 12 == 0 else make_raw_record(rng, "")
        for index in range(420)
    ]
    customer_ids = [
        "",
        " ",
        "s-1",
        *_DIRTY_TEXT[-4:],
        *(f"S-{index:03}" for index in range(413)),
    ]
    return [
        record
        | {
            "customerid": customer_id,
            "seniorcitizen": "Yes" if record["seniorcitizen"] == 1 else "No",
            "totalcharges": _maybe_corrupt(
                rng, rng.randrange(8000) / 4, [0.0, 0.0, 0.0, 90000.0, -9000.0], 0.3
            ),
            "churn": int(record["churn"] == "Yes"),
        }
        for customer_id, record in zip(customer_ids, records, strict=True)
    ]


def _make_updates(rng):
    updates = []
    for update_id in rng.sample(range(5000), 500):
        changed_at = _random_timestamp(rng)
        delay = timedelta(
            seconds=rng.choice([-5, 0, 0, 0.25, 3600, 3600.000001, 86400, 45 * 86400])
        )
        record = make_raw_record(rng, _random_customer_id(rng))
        is_delete = rng.random() < 0.15
        if rng.random() < 0.7:
            record |= {
                "contract": "Monthly",
                "internetservice": None,
                "paymentmethod": "Direct debit",
            }
        update = dict(
            update_id=update_id,
            changed_at=changed_at,
            received_at=changed_at + delay,
            is_delete=is_delete,
        )
        updates += [
            update | ({"customerid": record["customerid"]} if is_delete else record)
        ] * rng.choice([1, 1, 1, 3])
    return updates


def _scores(rng):
    scores = []
    for score_id in rng.sample(range(5000), 900):
        run_id = rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 99])
        score = _maybe_corrupt(
            rng, rng.random(), [None, 0.0, 0.25, 0.3, 0.4, 0.5, 1.0], 0.5
        )
        churn = _maybe_corrupt(rng, int(rng.random() < (score or 0.2)), [None])
        score, churn = {
            3: (0.4, churn),
            4: (score, 0),
            5: (score, None),
            6: (score, 1),
        }.get(run_id, (score, churn))
        record = dict(
            score_id=score_id,
            run_id=run_id,
            scored_at=_random_timestamp(rng),
            score=score,
            churn=churn,
        )
        scores.append(
            record
            | {
                "customerid": _maybe_corrupt(
                    rng, _random_customer_id(rng), ["", "nobody"]
                )
            }
        )
    return scores


def _make_contacts(rng):
    """Generate retention contacts, some at the exact time of an update or exactly 90 days before one."""
    return [
        dict(
            contact_id=contact_id,
            campaign=rng.choice(["spring", "Spring", ""]),
            customerid=_maybe_corrupt(
                rng, _random_customer_id(rng), [None, "", " ", " c-001", "c-hot "], 0.1
            ),
            contacted_at=_random_timestamp(rng)
            - timedelta(days=rng.choice([0, 90, 90])),
            offer=_maybe_corrupt(
                rng, rng.choice(["Discount", "Router"]), [None, "", "discount"]
            ),
            is_control=rng.random() < 0.3,
        )
        for contact_id in rng.sample(range(5000), 500)
    ]


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    files, lines = _make_extracts(rng)
    bronze = [make_raw_record(rng, _random_customer_id(rng)) for _ in range(300)]
    codes = [
        dict(field_name=name, allowed_value=value)
        for name, values in CODES.items()
        for value in values
    ]
    tables = {
        "extract_files": files,
        "extract_lines": lines,
        "subscriber_bronze": [*bronze, *bronze[:20], *bronze[:1] * 150, {}, {}],
        "subscriber_silver": _make_silver_records(rng),
        "subscriber_updates": _make_updates(rng),
        "category_codes": [
            *codes[2:],
            dict(field_name="contract", allowed_value="MONTHLY"),
            dict(field_name="region", allowed_value="North"),
        ],
        "model_runs": [
            dict(run_id=run_id, model_name=name, trained_at=START + timedelta(days=day))
            for run_id, name, day in zip(
                range(1, 9), "aaabbAcc", (1, 1, 0, 0, 1, 0, 0, 1), strict=True
            )
        ],
        "risk_scores": _scores(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"retention_contacts": _make_contacts(rng)}
