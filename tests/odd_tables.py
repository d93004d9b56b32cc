"""Generate small input tables that satisfy key constraints but are otherwise full of edge cases.

All names and values are synthetic. The large tables are skewed: about a third of each one's rows
share one user, and a third share one bundle or segment.
"""

from datetime import UTC, date, datetime, timedelta
from itertools import product
from math import inf, nan
from random import Random

from panelwise.domain import AGE_RANGES, AGE_BRACKETS, GENDERS, SOURCES

UIDS = [*range(-5, 110), 2**63 - 1, -(2**63)]
# The last two sort differently by code point than by UTF-16 code unit.
BUNDLES = [
    *(
        "chat",
        "Chat",
        "chat ",
        "",
        "007",
        "7",
        "news_25",
        "o'clock",
        'a,"b"',
        "tab\tbed",
    ),
    *("games", "maps", "radio", "café", "～", "\U0001f600"),
]
LABELS = [*AGE_BRACKETS, *AGE_BRACKETS, "13", "18 ", "", "f"]
AGES = [18, 24, 25, 30, 34, 35, 44, 45, 54, 55, 64, 65, 1985, 17, 0, -1, None]
CLAIMED_GENDERS = ["f", "F", " F", "m", "M", "m ", "U", "", "n/a", "\tf", None]
COUNTRIES = ["us", "us", "us", "US", "ca", "all", "unknown", "", None]
PERIODS = [
    date(2023, 8, 31),
    date(2023, 10, 31),
    date(2023, 11, 30),
    date(2023, 12, 31),
]
TIMES = [
    datetime(2023, 10, 31, 23, 59, 59, 999999, UTC),
    datetime(2023, 11, 1, tzinfo=UTC),
    datetime(2023, 11, 1, 12, tzinfo=UTC),
    datetime(2024, 2, 29, 23, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
]
DELAYS = [timedelta(hours=hours) for hours in (-1, 1, 24, 300)] + [
    timedelta(1, microseconds=1)
]
RATINGS = [
    0.66,
    0.33,
    0.22,
    0.1,
    0.7,
    0.700000001,
    0.7000000001,
    0.75,
    0.82,
    0.9,
    0.9,
    1.0,
]
EDGE_CASE_RATINGS = [0.0, -0.25, -1e-9, 0.1234567894, 3e11, None, nan, inf]
SCORES = [
    0.0,
    -0.0,
    0.2,
    0.5,
    0.65,
    0.6500000001,
    0.650000001,
    0.7004,
    0.8,
    0.81,
    0.815,
    0.82,
]
EDGE_CASE_SCORES = [0.8205, 0.9, 0.95, 1.0, 1.0000001, -0.1, None, nan, inf]
COUNTS = [0, 1, 1, 10, 10, 250, 4000, 10**12, None]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    return {
        "supply_records": _make_supply_records(rng),
        "user_store": [_make_user(rng, uid) for uid in UIDS if rng.random() < 0.9],
        "panel_users": [
            (
                uid,
                choice([*GENDERS * 3, "u", "F", None]),
                choice([*AGE_BRACKETS * 2, "13", None]),
            )
            for uid in UIDS
            if rng.random() < 0.8
        ],
        "model_scores": [_make_score(rng) for _ in range(900)],
        "profile_history": _make_profile_history(rng),
        "segment_members": [
            *((_hot(rng, BUNDLES), _hot(rng, [*UIDS, None])) for _ in range(150)),
            ("nobody", None),
            ("strangers", 999),
        ],
        "audience_stats": [
            row for run_id in range(6) for row in _make_run_stats(rng, run_id)
        ],
        "run_counts": [
            row for run_id in range(7) for row in _make_run_counts(rng, run_id)
        ],
        "bundle_stats": _make_bundle_stats(rng),
        "bundle_coverage": [
            (_hot(rng, [*BUNDLES, None]), choice([*LABELS, None]), choice(COUNTS))
            for _ in range(200)
        ],
        "bundle_ratings": [
            (bundle, label, choice(RATINGS * 2 + EDGE_CASE_RATINGS))
            for bundle in BUNDLES[:-3] + BUNDLES[-2:]
            for label in dict.fromkeys(LABELS)
            if rng.random() < 0.8
        ],
    }


def _hot(rng: Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _make_supply_records(rng: Random) -> list[tuple]:
    choice, rows = rng.choice, []
    for _ in range(500):
        seen_at = choice([*TIMES, None])
        claim = (_hot(rng, [*UIDS, None]), _hot(rng, [*BUNDLES, None]), choice(AGES))
        record = (*claim, choice(CLAIMED_GENDERS), seen_at)
        rows += [
            (*record, (seen_at or TIMES[0]) + choice(DELAYS))
            for _ in range(choice([1, 1, 2, 3]))
        ]
    rng.shuffle(rows)
    return rows


def _make_user(rng: Random, uid: int) -> tuple:
    choice = rng.choice
    apps = [
        {
            "bundle": _hot(rng, [*BUNDLES, None]),
            "requests": choice([1, 5, 2**31 - 1, 0, -3, None]),
        }
        for _ in range(choice([0, 1, 2, 4, 9]))
    ]
    apps = choice([apps, apps, apps, [*apps, None], None])
    return (
        uid,
        choice(COUNTRIES),
        choice(["a", "a", "b", None, f"rare{uid % 9}"]),
        choice(AGES),
        apps,
    )


def _pick_attribute_and_label(
    rng: Random, attribute: str | None = None
) -> tuple[str, str]:
    attribute = attribute or rng.choice(["age", "age", "gender", "gender", "Age"])
    return attribute, rng.choice(
        [*GENDERS * 4, "u", "18"] if attribute == "gender" else LABELS
    )


def _make_score(rng: Random) -> tuple:
    return (
        _hot(rng, UIDS),
        *_pick_attribute_and_label(rng),
        rng.choice(SCORES + EDGE_CASE_SCORES),
    )


def _make_profile_history(rng: Random) -> list[tuple]:
    return [
        (
            uid,
            period,
            *_pick_attribute_and_label(rng, attribute),
            rng.choice([*SOURCES * 4, "CS", "all"]),
            rng.choice(COUNTRIES),
        )
        for uid in UIDS
        for period in PERIODS
        for attribute, probability in {
            "age": 0.7,
            "gender": 0.7,
            "income": 0.05,
        }.items()
        if rng.random() < probability
    ]


def _make_measurement(rng: Random, segment: str | None, fault_rate: float) -> tuple:
    choice = rng.choice
    female_share = choice([0.0, 0.4, 0.5, 0.53, 1.0])
    age_distributions = [
        (0.75, 0.25),
        (0.7, 0.2, 0.1),
        (1.0,),
        (0.96, 0.07),
        (0.8, 0.1, 0.05, 0.05),
    ]
    age_distributions += [(0.1, 0.1)]
    shares = [female_share, choice([1 - female_share] * 4 + [0.5])]
    for _ in GENDERS:
        age_shares = [*choice(age_distributions), 0.0, 0.0, 0.0, 0.0, 0.0][:6]
        # Rotate the largest share into the age bracket in the segment name's suffix, if any.
        suffix = (segment or "")[-2:]
        shift = (
            AGE_BRACKETS.index(suffix) if suffix in AGE_BRACKETS else choice(range(6))
        )
        shares += age_shares[6 - shift :] + age_shares[: 6 - shift]
    if rng.random() < fault_rate:
        shares[rng.randrange(14)] = choice([None, nan, inf, -inf, -0.2, 75.0])
    return (
        choice(["a", "b", None]),
        segment,
        choice([5, 5, 5, 80, 1200, 0, -2, None]),
        *shares,
    )


def _corrupt_name(rng: Random, name: str) -> str | None:
    variants = [
        f"{name} ",
        f"{name}\n",
        f"{name}.csv",
        f"re_{name}",
        name.upper(),
        f"{name}0",
    ]
    return rng.choice([*variants, name.replace("5", "٥"), "", None])


def _make_run_stats(rng: Random, run_id: int) -> list[tuple]:
    ages = ["13", *AGE_BRACKETS]
    datestamps = ["240131", "230229"]
    segments_by_report = {
        "benchmark": [
            *(f"age_{age}_samp" for age in ages),
            *(
                f"age_demo_{datestamp}_{country}"
                for datestamp in datestamps
                for country in ("us", "ca")
            ),
            *map(
                "_".join,
                product(["age"], ages[::2], datestamps, ["05", "65", "70", "90"]),
            ),
            *map(
                "_".join,
                product(["gender_240131"], GENDERS, ["us", "ca"], ["65", "90"]),
            ),
            "gender_240131_f_ca_70_gender_240131_m_us_65",
            "age_18_samp_gender_240131_f_us_65",
        ],
        "vote": [
            f"vote_{threshold}_{age}" for threshold in (66, 67, 82) for age in ages
        ],
        "monthly": [
            *(f"age_{age}_{source}" for age in ages for source in SOURCES),
            *(f"gender_{gender}_{source}" for gender in "fm," for source in SOURCES),
            *BUNDLES[-2:],
        ],
        "validation": [
            f"age_{age_range}_{source}"
            for age_range in (*AGE_RANGES, "13-17", "25-29")
            for source in SOURCES
        ],
        "other": ["vote_66_18"],
    }
    # Keep the first three runs complete so the blend has valid input.
    copy_counts, fault_rate = (
        ([1, 1, 2], 0) if run_id < 3 else ([0, 1, 1, 1, 2, 3], 0.2)
    )
    rows = []
    for report, names in segments_by_report.items():
        if run_id == 5 and report != "benchmark":
            continue
        for name in names:
            segments = [name] * rng.choice(copy_counts)
            segments += [_corrupt_name(rng, name)] * (rng.random() < 0.25)
            rows += [
                (run_id, report, *_make_measurement(rng, segment, fault_rate))
                for segment in segments
            ]
    rng.shuffle(rows)
    return rows


def _make_run_counts(rng: Random, run_id: int) -> list[tuple]:
    choice = rng.choice
    labels = [*AGE_BRACKETS, *GENDERS, "13", None]
    keys = [
        *(
            ("benchmark", label, None, threshold)
            for label in labels[5:]
            for threshold in (65, 90, None)
        ),
        *(
            ("vote", label, None, threshold)
            for label in labels
            for threshold in (66, 82)
        ),
        *(
            (report, label, source, None)
            for report in ("monthly", "validation")
            for label in labels
            for source in (*SOURCES, "CS")
        ),
    ]
    # Run 1 has zero coverage for some labels, and run 2 for all labels.
    counts = {0: [1, 10, 4000], 1: [0, 0, 0, 7], 2: [0]}.get(run_id, COUNTS)
    return [
        (run_id, *key, choice(counts), choice([None, None, None, 0.75, 0.8, nan, inf]))
        for key in keys
        for _ in range(choice([1, 1, 2] if run_id < 3 else [0, 1, 1, 2]))
    ]


def _make_bundle_stats(rng: Random) -> list[tuple]:
    prefixes = ["check_", "check_", "\U0001f600test_"]
    names = [
        f"{rng.choice(prefixes)}{_hot(rng, BUNDLES)}_{rng.choice(LABELS)}"
        for _ in range(220)
    ]
    names += [
        "_25",
        "x_18",
        "check__35",
        "25",
        "check_chat_25\n",
        "check_chat-25",
        "",
        None,
    ]
    return [_make_measurement(rng, name, fault_rate=0.2) for name in names]
