"""Small synthetic input tables in which nearly every row is an edge case."""

import json
import math
import random
from datetime import datetime, timedelta

from leadlight.functions.parsing import KEY_PREFIX, header_name
from leadlight.schema import FEATURE_TABLE, PREDICTORS, TEXT

HOT_LEAD = "L000"
BOOLEAN_CHOICES = [True, False, False, False, None]
LEVELS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "NA",
    "é",
    "📊",
    "ｚ",
    'say "hi", \\',
    "${x}",
    "0=a",
    "007",
]
COHORT_BOUNDARIES = [
    datetime(2024, 5, 1, 7),
    datetime(2025, 5, 1, 7),
    datetime(2024, 12, 1, 8),
]
TIMES = [
    None,
    *(
        boundary - timedelta(microseconds=offset)
        for boundary in COHORT_BOUNDARIES
        for offset in (0, 1)
    ),
    *(
        datetime(2024, 6, 1) + timedelta(days=days)
        for days in (0, 1, 2, 95, 96, 281, 380)
    ),
    datetime(2024, 4, 10),
    datetime(2025, 3, 9, 2, 30),
]
LEAD_CHOICES = {
    "created_date": TIMES,
    "is_deleted": [*BOOLEAN_CHOICES, *[False] * 6],
    "intro_meeting": BOOLEAN_CHOICES,
    "converted_opportunity_id": [None, None, "", "O1"],
    "company": [
        *["[not provided]", "Not provided."] * 4,
        *(
            None,
            None,
            "",
            "...",
            "Acme, Inc.",
            "ACME llc\n",
            "Acme - Inc",
            "Acme Inc LLC",
            "Zinc",
        ),
        *("É.t.é incorporatedltd 2010", " été\tinc é", "\tAcme", "東京 Ltd"),
    ],
    "company_type": [None, None, None, "", "Private"],
    "number_of_employees": [None] * 12 + ["1-10", "11-50"],
    "title": [
        *(
            None,
            "",
            "Co-Founder & CEO",
            "CEO & President",
            "Founder & President",
            "Ceo",
        ),
        *(
            "A|President",
            "\npresident",
            "Vice president",
            "DIRECTOR",
            "Director",
            "svp",
        ),
        "Chief technical Officer",
    ],
    "department": [None, "", "SALES", "Sales ", "ÉTUDES"],
    "country": [
        None,
        None,
        "",
        "US",
        "Jerusalem",
        "Vatican",
        "can\n",
        "Indiana",
        "ÖSTERREICH",
    ],
    "inferred_country": [None, "United Kingdom", "france", "USA"],
    "tracked_country": [None, "Brazil", "Israel"],
    "state": [None, None, "", "CA", "ny\n", "é1", "California"],
    "inferred_state": [None, None, None, "Tx", "tx "],
    "tracked_state": [None, None, None, "wa", "07"],
    "postal_code": [
        *(None, "", "95060\n", "2134", "10001-1234"),
        *("📊 95060-123", "sw1a\t1aa", "１２３４５"),
    ],
    "inferred_postal_code": [None, None, None, "94107", "k1a 0b1", "7030"],
    "lead_group": [None, "Inbound", "inbound", "Inbound "],
    "form_fillout": BOOLEAN_CHOICES,
    "referrer_url": [
        None,
        "",
        "GOOGLE",
        "x" * 9000 + "laws",
        "getapp?from=google",
        "ownsite",
    ],
    "search_text": [None, "", "bi"],
    "source_type": [None, "", "API"],
    "content_download": BOOLEAN_CHOICES,
}
SCORES = [
    None,
    math.nan,
    math.inf,
    -0.1,
    1.2,
    0.0,
    1.0,
    0.5,
    0.5,
    0.3,
    0.7,
    0.1,
    0.9,
    1e-320,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all nine input tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    lead_ids = [f"{choice('Ll') if n else 'L'}{n:03d}" for n in range(240)]

    def sample_lead_id() -> str | None:
        return choice(
            [
                HOT_LEAD,
                HOT_LEAD,
                choice(lead_ids),
                choice(lead_ids),
                choice([None, "gone"]),
            ]
        )

    campaigns = [{"id": f"C{n}", "name": name} for n, name in enumerate([*LEVELS, "a"])]
    members = [
        {
            "id": f"{choice('Mm')}{n}",
            "lead_id": sample_lead_id(),
            "campaign_id": choice(
                [None, "gone", *(campaign["id"] for campaign in campaigns)]
            ),
            "created_date": choice(TIMES),
        }
        for n in range(900)
    ]
    feed = [
        {
            "feed_id": n,
            "fetched_at": choice([None, *_make_fetch_times()]),
            "payload": _random_payload(rng),
        }
        for n in range(150)
    ]
    score_log = [
        {
            "id": 3 * n - 10,
            "lead_id": sample_lead_id(),
            "score": choice(SCORES),
            "created_at": choice(TIMES),
            "batch_no": choice([None, 0, 1, 2, 2, 2, 7]),
        }
        for n in range(600)
    ]
    return {
        "crm_leads": [
            {
                "id": lead_id,
                **{name: choice(values) for name, values in LEAD_CHOICES.items()},
            }
            for lead_id in lead_ids
        ],
        "campaigns": campaigns,
        "campaign_members": members + members[:40] + members[:1] * 300,
        "training_leads": [make_feature_row(rng, f"T{n}") for n in range(203)],
        "training_csv": [
            {"file_name": name, "line_no": line_no, "line": line}
            for name in ("a.csv", "B.csv")
            for line_no, line in enumerate(
                [make_csv_header(), *(_random_csv_line(rng) for _ in range(90))], 1
            )
        ],
        "scoring_feed": feed + feed[:30],
        "scoring_replies": [
            {
                "reply_id": n,
                "batch_no": choice([1, 2, 9]),
                "received_at": choice(TIMES),
                "http_status": choice([None, 200, 500]),
                "body": _random_reply_body(
                    rng, [sample_lead_id() for _ in range(rng.randrange(9))]
                ),
            }
            for n in range(80)
        ],
        "score_log": score_log,
        "trial_predictions": [
            {
                "lead_id": lead_id,
                "model_name": name,
                "link": link,
                "raw_score": choice(scores),
            }
            for name, link, scores in [
                ("coarse", "identity", SCORES),
                ("constant", "identity", [0.5]),
                (
                    "odds",
                    "logit",
                    [-800.0, -1.0, -0.0, 0.0, 1e-17, 2.5, 800.0, -math.inf],
                ),
                ("fine", "other", [rng.gauss(0, 1e6) for _ in range(400)]),
            ]
            for lead_id in [*rng.sample(lead_ids, 200), "gone"]
        ],
    }


def make_feature_row(rng: random.Random, lead_id: str) -> dict:
    """Generate a training row whose `meeting` label is correlated with `inbound`.

    The features include constant, collinear and null flags.
    """
    inbound = rng.randrange(2)
    has_null_flags = rng.random() < 0.15
    row = {
        name: (
            rng.choice(LEVELS[: 3 + position % 12])
            if FEATURE_TABLE[name].dataType == TEXT
            else (None if has_null_flags else int(rng.random() < position / 50))
        )
        for position, name in enumerate(PREDICTORS)
    }
    meeting = int(rng.random() < 0.15 + 0.5 * inbound)
    return row | {
        "lead_id": lead_id,
        "meeting": meeting,
        "opportunity": meeting * rng.randrange(2),
        "inbound": inbound,
        "inbound_form": inbound,
        "search_phrase": 1 - inbound,
        "content_downloaded": 1,
        "campaign_touches": rng.choice([None, 1, 1, 2, 3, 11, 500]),
        "nth_contact": rng.choice([1, 1, 2, -3, rng.randrange(10**6)]),
    }


def make_csv_header() -> str:
    """Return the header line of an exported CSV file."""
    return ",".join(map(header_name, FEATURE_TABLE.names))


def make_csv_line(row: dict, **raw_cells: str) -> str:
    """Serialise a feature row as a CSV line, inserting `raw_cells` overrides without escaping."""

    def format_cell(value: object) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if {'"', ","} & set(text) else text

    return ",".join(
        raw_cells.get(name, format_cell(row.get(name))) for name in FEATURE_TABLE.names
    )


def make_reply_body(*entries: tuple[object, object]) -> str:
    """Build a model server's JSON response body from (id, probability) pairs."""
    responses = [
        {"id": lead_id, "result": {"Probability_1": score}}
        for lead_id, score in entries
    ]
    return json.dumps({"id": "batch", "responses": responses})


def _make_fetch_times() -> list[datetime]:
    watermark = max(time for time in TIMES if time)
    return [
        watermark + timedelta(hours=hours) for hours in (-1, 0, 1, 2, 23.999, 24, 99)
    ]


def _random_csv_line(rng: random.Random) -> str:
    row = make_feature_row(rng, f"T{rng.randrange(150)}")
    overrides = rng.choice(
        [
            *[{}] * 14,
            *(
                {"cto": cell}
                for cell in ("NA", '"NA"', '""', '"+1"', "-07", " 1", "1.0", "x", "１")
            ),
            *(
                {"state": cell}
                for cell in ('"NA"', '""', 'a"b', '"a" ', '"open', "a,b", '""""')
            ),
            {"vp": "2147483648"},
            {"nth_contact": "2147483648"},
            {"lead_id": "NA"},
            {"meeting": "2"},
            {"opportunity": ""},
        ]
    )
    return rng.choice([make_csv_line(row, **overrides)] * 20 + ["", "T1,1,0"])


def _random_payload(rng: random.Random) -> str | None:
    record = make_feature_row(
        rng, rng.choice([None, "", 12, *(f"N{n}" for n in range(40))])
    )
    record["vp"] = rng.choice(
        [1, "1", "+1", "-0", " 1", 1.5, True, "many", 2**31, [1], "+", "1-"]
    )
    record["state"] = rng.choice([record["state"], 12, True, {"a": [1]}])
    fields = {
        rng.choice([KEY_PREFIX, ""]) + k: v
        for k, v in record.items()
        if rng.random() < 0.95
    }
    text = json.dumps(
        fields | {"Founder": 1, "note": "x" * 3000}, ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [text] * 25 + [None, "", "timed out", text[:-1], text + "}", f"[{text}]"]
    )


def _random_reply_body(rng: random.Random, lead_ids: list[str | None]) -> str | None:
    scores = [0, 1, 0.25, 1e-7, 0.123456789012345, -0.01, 1.5, None, "0.5", True, [0.5]]
    edge_case_ids = ["", 7, "x" * 21, f"{HOT_LEAD} "]
    entries = [
        (rng.choice([lead_id] * 20 + edge_case_ids), rng.choice(scores))
        for lead_id in lead_ids
    ]
    body = make_reply_body(*entries)
    partly_invalid_body = make_reply_body(*entries, (HOT_LEAD, 0.5)).replace(
        "[{", '[5, null, {"id": "a"}, {', 1
    )
    invalid_bodies = [
        None,
        "<html>",
        body[:-2],
        body + "x",
        '{"responses": {"id": "a"}}',
        "[]",
    ]
    return rng.choice([body] * 12 + [partly_invalid_body] * 4 + invalid_bodies)
