"""Test tables with many edge-case values. All data, including corrupted text, is synthetic."""

import csv
import math
from decimal import Decimal
from random import Random

from stayscore.columns import CATEGORICAL_COLUMNS
from tests.support.tables import HEADER, csv_line, customer, score, update

TYPICAL_CATEGORIES = ("Yes", "No", "Month-to-month", "Two year")
EDGE_CASE_CATEGORIES = (
    None,
    "",
    " ",
    "yes",
    "No ",
    "a|b",
    "a,b",
    'a"b',
    "it's",
    "a\\b",
    "${env:HOME}",
)
# Composed and decomposed forms, and two characters whose order differs between UTF-8 and UTF-16.
EDGE_CASE_UNICODE = (
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\U0001f600",
)
EDGE_CASE_TOTALS = (
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1,204.50",
    "1d",
    "0x10",
    "1e999",
    "\t5",
)
EDGE_CASE_NUMERIC_STRINGS = (
    " 12.5 ",
    "+3",
    ".5",
    "7.",
    "1.2E+03",
    "-40.25",
    "0",
    "-0.0",
    "600.00",
)
EDGE_CASE_CHARGES = (None, math.nan, math.inf, -math.inf, 0.0, -5.0, 100.0, 1187.5)
EDGE_CASE_TENURES = (None, -1, 0, 1, 11, 12, 47, 48, 120, 121, 500)
OUTCOMES = ("Yes", "Yes", "Yes", "No", "No", "No", "No", "No", None, "yes", "Yes ", "")
EDGE_CASE_PROBABILITIES = (
    None,
    math.nan,
    -0.1,
    1.1,
    math.inf,
    0.0,
    -0.0,
    0.29,
    0.3,
    0.5,
    0.57,
    1.0,
)
HOT_CUSTOMER_ID = 7
# Includes a time that falls in the DST gap of the test session's time zone.
HOURS = (0, 0, 23.99, 24, 743.5, 744, 1610.5, 3000)


def _maybe_edge_case(rng: Random, edge_cases: tuple, default):
    return rng.choice(edge_cases) if rng.random() < 0.3 else default


def _make_record(rng: Random, customer_id: int) -> dict:
    categories = {
        name: _maybe_edge_case(
            rng,
            EDGE_CASE_CATEGORIES + EDGE_CASE_UNICODE,
            rng.choice(TYPICAL_CATEGORIES),
        )
        for name in CATEGORICAL_COLUMNS
    }
    return customer(
        customer_id,
        market_id=rng.choice((1, 1, 1, 2, 3, 4, 99, None)),
        **(categories | {"partner": None, "dependents": "No"}),
        tenure=_maybe_edge_case(rng, EDGE_CASE_TENURES, rng.randrange(73)),
        monthly_charges=_maybe_edge_case(
            rng, EDGE_CASE_CHARGES, rng.randrange(1800, 12000) / 100
        ),
        total_charges=_maybe_edge_case(
            rng,
            EDGE_CASE_TOTALS + EDGE_CASE_NUMERIC_STRINGS,
            f"{rng.random() * 8e3:.2f}",
        ),
        churn=rng.choice(OUTCOMES),
        notes=_maybe_edge_case(
            rng, ("", "  ", 'said "no", twice \\', "\U0001f600" * 3000), None
        ),
    )


def _make_updates(rng: Random) -> list[dict]:
    rows = []
    for update_id in range(200):
        customer_id = _maybe_edge_case(rng, (HOT_CUSTOMER_ID,), rng.randrange(380, 440))
        if rng.random() < 0.2:
            rows.append(update(update_id, customer_id, rng.choice(HOURS), "delete"))
        else:
            upsert = update(update_id, customer_id, rng.choice(HOURS))
            unseen_categories = (
                {"gender": "Other", "partner": "Yes"} if update_id % 9 == 0 else {}
            )
            rows.append(upsert | _make_record(rng, customer_id) | unseen_categories)
    return rows + rng.sample(rows, 30)


def _make_scores(rng: Random) -> list[dict]:
    rows = [
        score(
            score_id,
            _maybe_edge_case(
                rng, EDGE_CASE_PROBABILITIES, round(rng.random(), rng.choice((1, 9)))
            ),
            rng.choice(OUTCOMES),
            _maybe_edge_case(
                rng, (HOT_CUSTOMER_ID, HOT_CUSTOMER_ID, None, 9999), rng.randrange(40)
            ),
            rng.choice((1, 1, 2, 3)),
            rng.choice(HOURS),
        )
        for score_id in range(600)
    ]
    rows += [score(1000 + n, 0.4, "No", n, model_id=4) for n in range(25)]
    rows += [score(2000, 0.9, "Yes", model_id=5), score(2001, None, "Yes", model_id=6)]
    return rows + rng.sample(rows, 60)


def _make_export_lines(rng: Random) -> list[dict]:
    def make_line(
        customer_id: int, quoting: int = csv.QUOTE_MINIMAL, **overrides
    ) -> str:
        return csv_line((_make_record(rng, customer_id) | overrides).values(), quoting)

    valid_line = csv_line(customer(1).values())
    corrupted = [
        *(
            "",
            " ",
            HEADER,
            "stray text",
            valid_line + ",",
            valid_line[:-9],
            valid_line + '"open',
            valid_line + 'a"b',
        ),
        *(
            valid_line + '"a"b',
            valid_line + ' "a"',
            valid_line + '""',
            valid_line + '""""',
            valid_line + '"a"",""b"',
        ),
        *[
            make_line(value)
            for value in ("", " 1", "1.0", "x1", "١", 2**63, -(2**63), "+007")
        ],
        *[
            make_line(1, tenure=value)
            for value in ("ten", 2**31, -(2**31), "1e1", " 3")
        ],
        *[
            make_line(1, tenure=3, monthly_charges=text)
            for text in EDGE_CASE_TOTALS + EDGE_CASE_NUMERIC_STRINGS
        ],
        *[
            csv_line(customer(1, market_id=value).values())
            for value in ("north", 2**63, 2**40)
        ],
    ]
    quoted_header = csv_line(HEADER.split(","), csv.QUOTE_ALL)
    files = {
        1: [HEADER, *[make_line(n) for n in range(150)], valid_line, valid_line],
        2: [quoted_header, *[make_line(n, csv.QUOTE_ALL) for n in range(50)]],
        3: [HEADER, *corrupted],
        4: [HEADER],
        5: [
            HEADER,
            valid_line,
            csv_line(customer(2**40, monthly_charges="NaN").values()),
        ],
        6: ['a,"b ""c""",,a', "1,2.5", "3,4,5,6,7", '8,"x'],
        7: ['"broken', valid_line],
    }
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return rows + [{"file_id": 8, "line_no": 5, "line_text": valid_line}]


def _make_account(rng: Random) -> dict:
    record = _make_record(rng, 0)
    total = _maybe_edge_case(rng, EDGE_CASE_CHARGES, rng.random() * 8e3)
    return record | {"account_id": rng.randrange(300), "total_charges": total}


def _make_scorecards() -> dict[str, list[dict]]:
    scorecards = {2: ("-1", "1400"), 5: ("0", "0"), 2**40: ("-0.5", "999.99")}
    terms = [
        (2, "contract", "Month-to-month", "1"),
        (2, "tenure", "ignored", "-0.03"),
        (2, "tenure", None, "0.01"),
        (2, "gender", None, "5"),
        (2, "notes", "", "5"),
        (3, "contract", "Yes", "5"),
        (2**40, "monthly_charges", None, "0.005"),
        (2**40, "total_charges", None, "-0.0001"),
        (2**40, "dependents", "No", "0.25"),
        (2**40, "contract", "Two year", "-0.75"),
        (2**40, "contract", "Month-to-month", "0.5"),
        *[
            (2**40, "payment_method", value, f"0.{i}")
            for i, value in enumerate(EDGE_CASE_CATEGORIES + EDGE_CASE_UNICODE)
        ],
    ]
    return {
        "scorecards": [
            {
                "scorecard_id": key,
                "intercept": Decimal(intercept),
                "total_charges_fill": Decimal(fill_value),
            }
            for key, (intercept, fill_value) in scorecards.items()
        ],
        "scorecard_terms": [
            {
                "scorecard_id": key,
                "feature": feature,
                "category": value,
                "weight": Decimal(weight),
            }
            for key, feature, value, weight in terms
        ],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = Random(5)
    customer_ids = [*range(-3, 400), 2**63 - 1, -(2**63)]
    subscribers = [_make_record(rng, customer_id) for customer_id in customer_ids]
    territories = {1: "North", 2: "North", 3: None, 4: "north", 5: "South"}
    accounts = [_make_account(rng) for _ in range(400)]
    return {
        "subscribers": [*subscribers, customer(1000, market_id=50, total_charges=" ")],
        "subscriber_updates": _make_updates(rng),
        "score_log": _make_scores(rng),
        "export_lines": _make_export_lines(rng),
        "plan_accounts": accounts + accounts[:20],
        "markets": [
            {"market_id": key, "territory": name} for key, name in territories.items()
        ],
        "model_registry": [{"model_id": model_id} for model_id in (1, 2, 4, 5, 6, 7)],
        **_make_scorecards(),
    }
