"""Small test datasets rich in edge cases: nulls, NaN, ties, duplicates, midnight boundaries and skewed keys.

All data here, including the deliberately malformed CSV text, is synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from holdfast.sources.schemas import TABLE_SCHEMAS
from tests.support import write_table

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
INVALID_VALUES = [None, math.nan, math.inf, -math.inf]

_BOUNDARY_DATES = [
    "2010-06-09",
    "2010-10-17",
    "2011-03-10",
    "2011-03-11",
    "2011-06-09",
    "2011-07-09",
    "2011-12-09",
]
_BOUNDARY_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(hours=12),
]


def _sample_with_edge_cases(
    rng: random.Random, typical: float, *edge_cases: float | None
) -> float | None:
    return rng.choices([typical, *edge_cases], [40] + [1] * len(edge_cases))[0]


def order_lines(seed: int = 1, n_invoices: int = 400) -> list[tuple]:
    """Generate order lines skewed to customer 1 (about a third of rows), with duplicates arriving months apart."""
    rng = random.Random(seed)

    def sample_timestamp() -> datetime | None:
        typical = datetime(2009, 12, 1) + timedelta(minutes=rng.randrange(1_100_000))
        boundary = datetime.fromisoformat(rng.choice(_BOUNDARY_DATES)) + rng.choice(
            _BOUNDARY_OFFSETS
        )
        return rng.choices([typical, boundary, None], [14, 5, 1])[0]

    def sample_country() -> str | None:
        return rng.choice(
            [
                "Home",
                "Home",
                "home",
                "Home ",
                "Östra",
                "Zed",
                "Other",
                "\uff21",
                "\U0001d400",
                "",
                None,
            ]
        )

    rows = []
    for number in range(n_invoices):
        invoice_variants = [
            f"{number}",
            f"C{number}",
            f"c{number}",
            f" C{number}",
            "7",
            "",
            None,
        ]
        invoice = rng.choices(invoice_variants, [20, 4, 1, 1, 1, 1, 1])[0]
        customer_id = rng.choice([1, 1, None, *rng.sample(range(2, 90), 3)])
        invoice_ts = sample_timestamp()
        country = sample_country()
        for _ in range(rng.randint(1, 5)):
            line = (
                invoice,
                rng.choice(
                    [
                        "01",
                        "1",
                        "a",
                        "A",
                        "",
                        "post",
                        " M",
                        "xgift_0001",
                        None,
                        "POST",
                        "m",
                        "GiFt_0001_9",
                    ]
                ),
                rng.choice(["LAMP", "LAMP ", 'a "note"\nover two lines', "", None]),
                rng.choices([rng.randint(1, 9), -2, 0, None], [12, 2, 1, 1])[0],
                invoice_ts if rng.random() < 0.8 else sample_timestamp(),
                _sample_with_edge_cases(
                    rng, rng.randint(1, 4000) / 100, 0.0, -1.5, *INVALID_VALUES
                ),
                customer_id,
                country if rng.random() < 0.7 else sample_country(),
            )
            for _ in range(rng.choices([1, 2, 6], [8, 2, 1])[0]):
                arrival = rng.choice(
                    [
                        "2010-01-01",
                        "2010-12-10",
                        "2011-06-09 23:59",
                        "2011-06-10",
                        "2012-01-01",
                    ]
                )
                rows.append(
                    (
                        *line,
                        rng.choice(["year_1", "year_2", "resend"]),
                        datetime.fromisoformat(arrival),
                    )
                )
    rng.shuffle(rows)
    return rows


def extract_files() -> list[tuple]:
    valid_line = "0017,007,LAMP,2,2011-01-02 03:04:05,1.50,12.0,Home"
    texts = [
        "",
        "\n" + valid_line,
        HEADER,
        HEADER + "\r",
        HEADER.upper() + "\n" + valid_line,
        HEADER.replace(",Price", ", Price") + "\n" + valid_line,
        f"{HEADER}\r\n{valid_line}\r\n\r\n{valid_line}\n{HEADER}\n{valid_line},extra\n1,2\n \n{valid_line}\r",
        f'"country","In,voice",{HEADER},invoice\n"A, B",x,1,2,"say ""hi"" \\",-0,,,,ignored,also\n,,,,"",,,,,,',
        "\n".join(
            [HEADER]
            + [
                valid_line.replace("LAMP", text)
                for text in ('7" PIPE', '"open', '"a"b', ' "a"', '""""')
            ]
            + [valid_line.replace("LAMP", '"' + 'x"",' * 9000 + '"')]
            + [
                valid_line.replace(",2,", f",{text},")
                for text in ("two", "2.00", "+2", " 2", "1e3", '"3"', "٣")
            ]
            + [valid_line.replace(",2,", f",{number},") for number in (2**63, -(2**63))]
            + [
                valid_line.replace("1.50", text)
                for text in (".5", "5.", "NaN", "1e2", "-0.25", "7")
            ]
            + [
                valid_line.replace("2011-01-02", text)
                for text in ("2011-02-29", "2012-02-29", "2011-1-2", "0000-01-01")
            ]
            + [
                valid_line.replace(" 03:04:05", text)
                for text in (" 24:00:00", " 23:59:60", "T03:04:05", " 03:04", "")
            ]
        ),
    ]
    return [
        (f"branch_{i}.csv", datetime(2011, 1, 1 + i), text)
        for i, text in enumerate(texts)
    ]


def rfm_histories() -> list[tuple]:
    rng = random.Random(2)
    histories = [
        (0, 0, 0),
        (0, 0, 555),
        (400, 550, 555),
        (300, 10, 555),
        (3, 0, 0),
        (-1, 0, 9),
        (2, -1, 9),
        (5, 7, 7),
    ]
    histories += [(1, 10 + offset, 9) for offset in range(7)]
    for _ in range(150):
        age = rng.randrange(556)
        recency = rng.randint(0, age) if rng.random() < 0.7 else 0
        histories.append((min(recency, rng.randint(1, 12)), recency, age))
    return [
        (
            90 + i,
            *history,
            _sample_with_edge_cases(
                rng, rng.uniform(5, 900), 0.0, -3.0, *INVALID_VALUES
            ),
            rng.choice([None, 0, 1, 4]),
        )
        for i, history in enumerate(histories)
    ]


def backtest_scores() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for customer_id in range(400):
        risk = rng.random()
        is_one_time_buyer = rng.random() < 0.35
        score_a = _sample_with_edge_cases(rng, risk, 0.0, -0.0, 1.2, *INVALID_VALUES)
        score_b = _sample_with_edge_cases(
            rng, rng.choice([round(risk, 1), 0.5]), *INVALID_VALUES
        )
        label = int(rng.random() < risk)
        fold = rng.choice(["train", "test"])
        p_alive = 1.0 if is_one_time_buyer else rng.random()
        rows.append(
            (
                customer_id,
                fold,
                label,
                int(is_one_time_buyer),
                rng.randrange(9),
                p_alive,
                score_a,
                score_b,
            )
        )
    return rows


def customer_values() -> list[tuple]:
    """Generate customer values where a third of the customers tie and the budget cutoff falls within the tie."""
    rng = random.Random(4)
    return [
        (
            customer_id,
            _sample_with_edge_cases(
                rng, rng.choice([rng.expovariate(1), 0.4]), -0.001, *INVALID_VALUES
            ),
            rng.random(),
            rng.choice([80.0, None]),
            _sample_with_edge_cases(
                rng,
                rng.choice([rng.lognormvariate(4, 1.5), 120.0]),
                0.0,
                -5.0,
                *INVALID_VALUES,
            ),
        )
        for customer_id in range(3000)
    ]


def risk_scores() -> list[tuple]:
    rng = random.Random(5)

    def sample_risk() -> float:
        return 0.75 if rng.random() < 0.7 else rng.randint(0, 20) / 20

    return [
        (
            customer_id,
            _sample_with_edge_cases(rng, sample_risk(), math.nan),
            "test",
            rng.choice([0.0, rng.random()]),
            0.0,
        )
        for customer_id in range(20, 3020)
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    draws = [
        (1, 0.6, 40.0, 0.9, 6.0, 1.8, 4.0, 650.0),
        (2, 0.6, 40.0, 0.9, 6.0, 1.8, 4.0, 650.0),
    ]
    draws += [
        (3, 0.5, 45.0, 1.4, 8.0, 2.0, 3.0, 500.0),
        (4, 0.5, 45.0, 1.4, 8.0, 2.0, 1.0, 500.0),
    ]
    tables = {
        "order_lines": order_lines(),
        "extract_files": extract_files(),
        "rfm_histories": rfm_histories(),
        "backtest_scores": backtest_scores(),
        "customer_values": customer_values(),
        "risk_scores": risk_scores(),
        "parameter_draws": draws,
        "retention_playbook": [
            ("Low", "Low", ' Say "hello", café \\ '),
            ("high", "Low", "never matches"),
            ("High", "High", ""),
        ],
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)
