"""Small versions of all seven input tables, with the data quality problems found in real feeds.

All rows are synthetic, including the malformed CSV lines. The tables contain nulls, NaNs, duplicate rows
and strings that differ only in case, whitespace or Unicode normalization. They are also skewed: one provider,
one patient series, one claim id and one submission each account for about a third of their table.
"""

import csv
import datetime
import io
import math
from pathlib import Path
from random import Random

from claimrisk.queries.data_folder import TABLE_SCHEMAS
from claimrisk.schemas import CLAIMS, LABEL
from tests.support import day, write_table

EDGE_CASE_STRINGS = (
    " padded ",
    " ",
    "comma, inside",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "old\rmac",
    "dos\r\nlines\r\n",
    "\ttab",
    "#comment",
    "NA",
    "null",
    "\ufeffmark",
    "nul\0inside",
    "\uffff",
    "\U0001f48a",
    "long " * 1000,
)
CATEGORIES = (
    "GP",
    "gp",
    "GP ",
    "Caf\u00e9",
    "Cafe\u0301",
    "Ear, Nose",
    '"Spa"\n',
    "\uff21",
    "\U0001f48a",
)
PROVIDER_IDS = ("hot", "HOT", "\uff21", "\U0001f48a", *(f"p{i}" for i in range(20)))
MALFORMED_FIELDS = (
    '"a',
    'a"b',
    '"a"b',
    "1,2",
    "1e3",
    "1.",
    "-",
    " 7",
    "\u0661",
    "2023-02-29",
    "2024-1-5",
    "2",
    "NaN",
)


def write_edge_case_tables(output_dir: Path, claims: int) -> str:
    """Write the tables, each with about ``claims`` rows, and return the output directory."""
    rng = Random(7)
    tables = {
        "claims": _claims(rng, "c", claims),
        "new_claims": _claims(rng, "n", claims),
        "providers": _generate_providers(rng)[:claims],
        "claim_submissions": _generate_submissions(rng, claims),
        "claim_csv_lines": _generate_csv_lines(rng, claims),
        "screened_claims": _generate_extract(rng, claims),
        "processed_claims": _generate_extract(rng, claims),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(output_dir)


def _generate_claim(rng: Random, claim_id: str | None) -> dict:
    in_hot_series = rng.random() < 1 / 3
    values = {
        "provider_id": "hot" if rng.random() < 1 / 3 else rng.choice(PROVIDER_IDS),
        "provider_category": rng.choice(CATEGORIES),
        "drug_code": "d0" if in_hot_series else rng.choice(["d0", "D0", "d1"]),
        "claim_amount": rng.choice(
            [round(rng.lognormvariate(4, 1), 2)] * 20 + [0.0, -35.5, 50.0, math.nan]
        ),
        "claim_date": day(rng.choice([rng.randrange(730), rng.randrange(60, 75)])),
        "patient_id": "unknown" if in_hot_series else f"patient{rng.randrange(30)}",
        "submission_count": rng.choice([1] * 30 + [0, 2, 3]),
        "region": rng.choice(EDGE_CASE_STRINGS),
    }
    edge_case_draw = rng.random()
    if edge_case_draw < 0.02:
        values |= {"provider_category": "Flat fee", "claim_amount": 70.1}
    elif edge_case_draw < 0.03:
        values |= {
            "provider_category": f"Only {claim_id}",
            "provider_id": f"only {claim_id}",
        }
    elif edge_case_draw < 0.035:
        values["claim_date"] = rng.choice(
            [datetime.date(1899, 12, 30), datetime.date(2099, 12, 31)]
        )
    is_fraud = rng.random() < (
        0.7 if values["submission_count"] > 1 or values["claim_amount"] > 250 else 0.12
    )
    with_nulls = {
        name: None if rng.random() < 0.04 else value for name, value in values.items()
    }
    return with_nulls | {"claim_id": claim_id, LABEL: int(is_fraud)}


def _claims(rng: Random, prefix: str, count: int) -> list[dict]:
    """Generate claims of which 10% duplicate an earlier claim under a new id. About half of those copy the first claim."""
    originals = [
        _generate_claim(rng, f"{prefix}{i}") for i in range(count - count // 10)
    ]
    duplicates = [
        rng.choice([originals[0], rng.choice(originals)]) for _ in range(count // 10)
    ]
    return [
        claim | {"claim_id": f"{prefix}{i}"}
        for i, claim in enumerate(originals + duplicates)
    ]


def _generate_providers(rng: Random) -> list[dict]:
    categories = (*CATEGORIES, None, "Never billed")
    providers = [
        {"provider_id": provider_id, "provider_category": rng.choice(categories)}
        for provider_id in PROVIDER_IDS[2:-2]
    ]
    return [
        {"provider_id": "hot", "provider_category": "GP"},
        {"provider_id": "idle"},
        *providers,
    ]


def _pick_claim_id(rng: Random, claims: int) -> str | None:
    known_id = f"c{rng.randrange(claims)}"
    unknown_id = f"x{rng.randrange(claims)}"
    return rng.choices(["c0", known_id, unknown_id, None], weights=[7, 8, 5, 1])[0]


def _generate_submissions(rng: Random, count: int) -> list[dict]:
    start = datetime.datetime(2024, 3, 25)
    submissions = [
        _generate_claim(rng, _pick_claim_id(rng, count))
        | {
            "submission_id": i - 5,
            "received_at": start + datetime.timedelta(hours=rng.randrange(0, 600, 6)),
        }
        for i in range(count)
    ]
    return (
        submissions
        + rng.sample(submissions, count // 10)
        + submissions[:1] * (count // 2)
    )


def _generate_extract(rng: Random, count: int) -> list[dict]:
    def generate_row() -> dict:
        flag = rng.choice([0, 0, 0, 1, None])
        return _generate_claim(rng, _pick_claim_id(rng, count)) | {
            "risk_score": rng.choice(
                [rng.uniform(0, 100)] * 6 + [0.0, 50.0, None, math.nan]
            ),
            "upcoding_score": rng.choice([rng.gauss(0, 0.3), 0.25, None, math.nan]),
            "flagged_high_risk": flag,
            "is_flagged": flag,
        }

    rows = [generate_row() for _ in range(count)]
    return rows + rng.sample(rows, count // 10)


def _generate_csv_lines(rng: Random, count: int) -> list[dict]:
    headers = {
        "plain.csv": CLAIMS.names,
        "reversed with remark.csv": ["remark", *reversed(CLAIMS.names)],
        "lacks a column.csv": CLAIMS.names[1:],
        "repeats a column.csv": [*CLAIMS.names, "region"],
    }
    lines = [
        (file_name, _format_csv_line(columns, csv.QUOTE_ALL))
        for file_name, columns in headers.items()
    ]
    lines += [
        ("empty header.csv", ""),
        ("empty header.csv", "a"),
        ("bad header.csv", '"a'),
        ("bad header.csv", "a"),
    ]
    lines += [("header only.csv", "a,,NA"), ("plain.csv", ""), lines[0]]
    for i in range(count):
        file_name = rng.choices(list(headers), weights=[6, 3, 1, 1])[0]
        claim = _generate_claim(rng, rng.choice([f"f{i}"] * 20 + [None]))
        fields = [
            _format_csv_line([claim.get(column)], csv.QUOTE_MINIMAL)
            for column in headers[file_name]
        ]
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        lines.append((file_name, ",".join(fields)))
    return [
        {"line_id": 3 * index, "file_name": file_name, "line_text": text}
        for index, (file_name, text) in enumerate(lines[:count])
    ]


def _format_csv_line(values: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().replace("\r", "").replace("\n", "")
