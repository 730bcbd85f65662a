"""Small source tables covering edge cases: nulls, ties, duplicates and unusual text.

All data is synthetic, including the deliberately corrupted names and malformed CSV lines.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.helpers import write_sources

BRANDS = [
    "Velmo",
    "Korrin Bay",
    "Zénith",
    "Ab",
    "Tarn & Oslo",
    "Дельта",
    "Quill Quill Press",
    "Orba Noodle Bar To Go",
]
INDUSTRY_SUFFIXES = ["", " Air", " Coffee", " Car Hire", " Holdings"]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "***",
    "0000",
    "Inc",
    "-inc",
    "🙂",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "#note",
]
EDGE_CASE_NAMES += [
    "line\nbreak",
    "cr\r\nlf",
    "\rlone",
    "nul\0",
    "\N{BYTE ORDER MARK}mark",
]
MARKETS = [
    "NORTH",
    "NORTH",
    "NORTH",
    "north",
    "North ",
    "ÖST",
    "öst",
    "NEW NORTH",
    "",
    None,
]


def misspell(name: str, rng: random.Random) -> str:
    pos = rng.randrange(len(name) + 1)
    words = name.split(" ")
    return rng.choice(
        [
            name,
            name.upper(),
            name.lower(),
            name[:pos] + name[pos + 1 :],
            name[:pos] + rng.choice("aeZ .") + name[pos:],
            name[:pos] + rng.choice("aeZ") + name[pos + 1 :],
            name[: max(pos, 1)],
            " ".join(rng.sample(words, len(words))),
            name + " " + rng.choice(words),
            name.replace(
                " ", rng.choice(["_", "-", "", "  ", "\t", "\N{NO-BREAK SPACE}"])
            ),
            name
            + rng.choice(
                [
                    " Inc",
                    " Inc.",
                    " LLC 12345",
                    " #4471",
                    " Co ",
                    "\t",
                    " Uptown Riverside Annex",
                ]
            ),
            rng.choice(["The ", "PAY *", " "]) + name,
        ]
    )


def _choice_or_none(rng: random.Random, *values):
    return rng.choice([*values, *values, None])


def _make_account(rng: random.Random, companies: list) -> dict:
    return {
        "company_name": rng.choice(companies),
        "region": _choice_or_none(rng, "WEST", "EAST"),
        "market": rng.choice(MARKETS),
        "account_owner": _choice_or_none(rng, "Ada", "Bo", "Émile"),
        "status": _choice_or_none(rng, "Signed", "Queued"),
        "notes": rng.choice(EDGE_CASE_NAMES),
        "account_status": _choice_or_none(rng, "Live"),
        "acv": _choice_or_none(rng, 0, 1_000, 25_000),
        "tenure_months": _choice_or_none(rng, 3, 40),
        "last_contacted": _choice_or_none(rng, date(2024, 3, 7)),
    }


def _make_export_lines(rng: random.Random, header: str, type_codes: str) -> list[dict]:
    valid_values = {
        "t": ["x", "", '""', '"a,b"', '"say ""hi"""', " padded ", "Zénith", '""""'],
        "n": ["7", "-3", "12.0", '"5"', "007", "-0"],
        "d": ["3/7/25", "03/07/25", "2/29/24", "12/31/99", ""],
    }
    invalid_values = {
        "t": ['"open', 'mid"dle', '"closed"late', "one,more"],
        "n": [
            "",
            "1.5",
            "1e3",
            " 4",
            "+4",
            "3.00",
            "3000000000",
            "9223372036854775808",
            "٣",
            "-",
        ],
        "d": ["2/29/25", "13/1/25", "2025-03-07", "3/7/2025", "0/1/25", "3/7/5"],
    }
    lines = [header, "\N{BYTE ORDER MARK}" + header + "\r", None, "", "\r", " "]
    for _ in range(300):
        fields = [
            rng.choice((invalid_values if rng.random() < 0.07 else valid_values)[code])
            for code in type_codes
        ]
        line = ",".join(fields[: rng.choice([-1, *[len(fields)] * 20])])
        lines.append(
            rng.choice(["", "", "\N{BYTE ORDER MARK}"]) + line + rng.choice(["", "\r"])
        )
    return [
        {
            "line_id": i,
            "file_name": f"part{i % 3}.csv",
            "line_no": i // 3 + 1,
            "line_text": line,
        }
        for i, line in enumerate(lines)
    ]


def _make_embedding(rng: random.Random, name: str) -> list | None:
    char_counts = [float(name.lower().count(chr(code))) for code in range(64, 128)]
    invalid_vectors = [
        None,
        char_counts[1:],
        [0.0] * 64,
        *([x, *char_counts[1:]] for x in (None, float("nan"), float("-inf"))),
    ]
    return (
        rng.choice(invalid_vectors)
        if rng.random() < 0.15
        else [x * rng.choice([1, 1, 1.25]) for x in char_counts]
    )


def write_edge_case_sources(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    base_names = [brand + suffix for brand in BRANDS for suffix in INDUSTRY_SUFFIXES]
    companies = (
        [misspell(rng.choice(base_names[:30]), rng) for _ in range(45)]
        + base_names[:20:2]
        + EDGE_CASE_NAMES
    )
    merchants = [
        (misspell(base_name, rng), i)
        for i, base_name in enumerate(base_names)
        for _ in range(4)
    ]
    merchants += [(name, 0) for name in EDGE_CASE_NAMES] + [
        (" ".join(base_names[:25]), 1)
    ]

    accounts = [
        _make_account(rng, companies) | {"id": _choice_or_none(rng, *range(30))}
        for _ in range(170)
    ]
    accounts += accounts[:10] + [
        {"company_name": name, "junk_col_1": " "} for name in companies[::3]
    ]
    # These two accounts have colliding hashed IDs.
    accounts.append({"company_name": "Twin ", "market": "NEW NORTH", "acv": 1})
    accounts.append({"company_name": "Twin NEW ", "market": "NORTH"})
    merchants += [("Twin", 2), ("Twin NEW", 3)] * 3

    transactions = []
    for i in range(1_800):
        name, company_index = merchants[0] if i % 3 == 0 else rng.choice(merchants)
        domains = [f"d{company_index}.test"] * 14 + [
            f"d{company_index + 1}.test",
            f"x{i % 90}.test",
            "",
            None,
        ]
        transactions.append(
            {
                "txn_id": rng.choice([i, i, i // 2, -7]),
                "channel": _choice_or_none(rng, "web"),
                "txn_date": _choice_or_none(
                    rng,
                    *(
                        date(2022, 10, 1) + timedelta(rng.randrange(1_250))
                        for _ in range(8)
                    ),
                ),
                "merchant_category": _choice_or_none(rng, "Dining", "Travel"),
                "merchant_name": name,
                "merchant_domain": rng.choice(domains),
                "spend": _choice_or_none(
                    rng, -400, 0, 100, rng.randrange(10_000), 10**12
                ),
                "market": "NORTH" if i % 3 == 0 else rng.choice([*MARKETS, "NOWHERE"]),
                "region": _choice_or_none(rng, "WEST", "EAST"),
                "loaded_at": datetime(2023, 1, 1)
                + timedelta(days=rng.randrange(1_150), seconds=i),
            }
        )
    transactions += transactions[:40]
    transactions += [
        row | {"loaded_at": row["loaded_at"] + timedelta(200)}
        for row in transactions[30:70]
    ]

    changes = [
        _make_account(rng, companies[:25] + base_names[30:34] + [None])
        | {
            "change_id": i,
            "change_type": rng.choice(["upsert", "upsert", "upsert", "delete"]),
            "changed_at": datetime(
                2025,
                rng.randint(1, 12),
                9,
                rng.choice([0, 23]),
                rng.choice([0, 1, 2, 59]),
            ),
            "loaded_at": datetime(2025, rng.randint(1, 12), 1),
        }
        for i in range(400)
    ]
    for change in changes[::3]:
        change["company_name"] = base_names[0]

    names = sorted(
        {
            name
            for name in [*companies, *(name for name, _ in merchants)]
            if name is not None
        }
    )
    reviews = [
        {
            "review_id": i,
            "market": rng.choice(MARKETS),
            "merchant_name": (merchant := rng.choice(merchants))[0],
            "company_name": rng.choice(
                [base_names[merchant[1]], rng.choice(companies)]
            ),
            "is_match": _choice_or_none(rng, True, False),
            "reviewed_at": datetime(2025, rng.choice([1, 7, 9]), 1),
        }
        for i in range(500)
    ]
    return write_sources(
        folder,
        merchant_transactions=transactions,
        raw_crm_accounts=accounts,
        crm_account_changes=changes + changes[:20],
        crm_export_lines=_make_export_lines(rng, "id,company_name", "ntttttttttntnd"),
        txn_export_lines=_make_export_lines(rng, "txn_id,channel", "ntdtttttntt"),
        name_vectors=[
            {"vector_id": i, "raw_name": name, "embedding": _make_embedding(rng, name)}
            for i, name in enumerate(names + names[::4])
        ],
        match_reviews=reviews,
        saved_filters=[
            dict(zip(["view_name", "field_name", "field_value"], row))
            for row in [
                ("old labels", "ownership_status", "Owned"),
                ("old labels", "ownership_status", "Managed"),
                ("old labels", "merchant_status", "Active"),
                ("nameless", "merchant_name", None),
                ("nameless", "merchant_name", ""),
                ("nameless", "account_owner", None),
                ("nameless", "merchant_category", None),
                ("nameless", "merchant_category", "Travel"),
                ("retired", "tier", "gold"),
                ("retired", "band", "Owned"),
                ("mixed", "tier", "gold"),
                ("mixed", "account_owner", "Ada"),
                ("mixed", "account_owner", "Ada"),
                ("nothing", "merchant_category", "Owned"),
            ]
        ],
    )
