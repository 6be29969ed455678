"""Small synthetic source tables with far more data quality issues than real data. All values are fictitious.

The data is skewed: one presentation accounts for about a third of the rows, and many rows duplicate a single row.
"""

import random

from rxlake.feeds import EPD, PCA, SCMD
from tests.support import COLUMNS, make_timestamp, get_month_start

PADDING = [" ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\r\n"]
BLANKS = [None, "", " ", "\N{NO-BREAK SPACE}\t"]
BAD_MONTHS = [
    "202313",
    "202300",
    "199912",
    "2023-01",
    "2301",
    "２０２３０１",
    "2023010",
]
EDGE_CASE_NUMBERS = [
    "-0",
    "0",
    "1e2",
    "1.5E-7",
    ".5",
    "5.",
    "+7",
    "-3.25",
    "0.0000005",
    "NaN",
    "inf",
    "12d",
    "1,204.50",
    "£3",
    "n/a",
    "1e40",
    "٣",
    "1_000",
    "1.2.3",
    "8700000000.12345",
    "\x017",
]

MONTHS = [f"{get_month_start(i):%Y%m}" for i in range(29)]
PRESENTATIONS = [f"0{i % 4 + 1}0{i:02d}0000AAAAAA" for i in range(16)] + [
    "21010000001",
    "21010000002",
]
GENERICS = [f"3590821100000{i:04d}" for i in range(12)] + [
    "300000001",
    "300000002",
    "30000000003",
]
BRANDS = [f"4242771100000{i:04d}" for i in range(6)]
BOARDS = [
    ("North", "Y1", "Board A", "QA"),
    ("North", "Y1", "Board B", "QB"),
    ('Süd, "x"', "Y2", "Board C", "QC"),
]
TRUSTS = ["RA", "RB", "RC", "RD", "RE", "RF"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def add_noise(value, *bad_values, rate=0.1):
        if rng.random() >= rate:
            return value
        return rng.choice(
            [
                *BLANKS,
                *bad_values,
                rng.choice(PADDING) + value,
                value + rng.choice(PADDING),
                value.lower(),
            ]
        )

    def random_code(codes, rate=0.15):
        value = rng.choice(codes)
        return add_noise(
            value,
            "nan",
            "None",
            f"{value}.0",
            f"{value}.0.0",
            "nan.0",
            "unknown",
            "77",
            rate=rate,
        )

    def random_presentation_code():
        return random_code(PRESENTATIONS[:1] if rng.random() < 1 / 3 else PRESENTATIONS)

    def random_measure():
        return add_noise(
            f"{rng.lognormvariate(3, 1):.{rng.choice([0, 2, 7])}f}",
            *EDGE_CASE_NUMBERS,
            rate=0.15,
        )

    def random_month():
        return add_noise(rng.choice(MONTHS), *BAD_MONTHS)

    def make_feed_rows(feed, count, **column_generators):
        rows = []
        for _ in range(count):
            row = {name: add_noise("Same") for name in feed.columns} | {
                name: random_measure() for name in feed.measures.values()
            }
            if "icb_code" in feed.keys:
                row |= {
                    column: add_noise(value)
                    for column, value in zip(
                        list(feed.keys.values())[1:], rng.choice(BOARDS)
                    )
                }
            rows.append(
                row
                | {"year_month": random_month()}
                | {name: generate() for name, generate in column_generators.items()}
            )
        rows += rng.choices(rows, k=count // 10) + rows[:1] * (count // 4)
        rng.shuffle(rows)
        return [
            row
            | {"source_file": f"{feed.name}_{rng.choice([*MONTHS[::6], 'resent'])}.csv"}
            for row in rows
        ]

    scmd_generators = {
        "ods_code": lambda: random_code(TRUSTS),
        "vmp_snomed_code": lambda: random_code(GENERICS + BRANDS[:1]),
    }
    modified_day_by_file = {
        "map 20240101.xlsx": 9,
        "map 20240601.xlsx": 2,
        "map 20240601 (2).xlsx": 2,
        "extra.xlsx": 1,
        "a20259999": 3,
    }
    hierarchy_columns = COLUMNS["bnf_hierarchy"][3:]
    product_levels = [("VMP", GENERICS), ("AMP", BRANDS), ("VMPP", ["555"])]
    snapshot_files = [
        "bnf_code_current_202401_version_88.csv",
        "bnf_code_current_202502_version_88.csv",
        "draft.csv",
    ]
    return {
        EPD.table: make_feed_rows(
            EPD,
            1500,
            bnf_code=random_presentation_code,
            practice_code=lambda: random_code(["A1", "A2", "A3", "-"]),
            unidentified=lambda: add_noise(rng.choice("YN"), "maybe"),
        ),
        PCA.table: [
            row
            for row in make_feed_rows(
                PCA,
                900,
                bnf_presentation_code=random_presentation_code,
                generic_bnf_equivalent_code=random_presentation_code,
                supplier_name=lambda: add_noise(
                    rng.choice(["Acme", "ACME", "Élan", "Zed"])
                ),
                prep_class=lambda: add_noise(f"{rng.randrange(1, 20):02d}"),
            )
            if "202408" not in (row["year_month"] or "")
        ],
        SCMD.table: make_feed_rows(SCMD, 1200, **scmd_generators),
        "scmd_revisions": [
            row | {"published_at": make_timestamp(rng.randint(1, 3))}
            for row in make_feed_rows(SCMD, 600, **scmd_generators)
        ],
        "code_crosswalk": [
            {
                "source_file": file_name,
                "file_modified_at": make_timestamp(day + (rng.random() < 0.05)),
                "product_level": add_noise(level, rate=0.2),
                "bnf_code": random_code([bnf_code]),
                "snomed_code": random_code(
                    codes if rng.random() < 0.1 else [codes[index % len(codes)]]
                ),
            }
            for file_name, day in modified_day_by_file.items()
            for index, bnf_code in enumerate(PRESENTATIONS)
            for level, codes in rng.choices(
                product_levels, weights=[8, 3, 0.3], k=rng.randrange(4)
            )
        ],
        "bnf_hierarchy": [
            {
                column: add_noise(f"{column} {index % (2 + depth)}")
                for depth, column in enumerate(hierarchy_columns)
            }
            | {
                "source_file": file_name,
                "year_month": random_month(),
                "bnf_chemical_substance_code": add_noise(bnf_code[:2]),
                "bnf_presentation_code": add_noise(
                    rng.choice([bnf_code, bnf_code.lstrip("0")])
                ),
            }
            for file_name in snapshot_files
            for index, bnf_code in enumerate(PRESENTATIONS + PRESENTATIONS[:4])
        ],
        "trust_register": [
            {
                "source_list": rng.choice(
                    ["primary", "primary", "fallback", "fallback", "other"]
                ),
                "organisation_code": add_noise(rng.choice(TRUSTS[:-1]), rate=0.25),
                "high_level_health_geography": add_noise(
                    rng.choice(["QA", "QB", "QC", "QC", "QZ"]), rate=0.2
                ),
            }
            for _ in range(18)
        ],
        "vmp_supersessions": [
            *(
                {
                    "vmp_prev": random_code(GENERICS[6:], 0.3),
                    "vmp_new": random_code(GENERICS, 0.3),
                }
                for _ in range(14)
            ),
            {"vmp_prev": "300000001", "vmp_new": "99999999999999999"},
            {"vmp_prev": "8", "vmp_new": "8"},
            {"vmp_prev": "9", "vmp_new": "8"},
        ],
        "price_concessions": [
            {
                "year_month": random_month(),
                "vmp": random_code(GENERICS),
                "price_concession": random_measure(),
            }
            for _ in range(170)
        ],
    }
