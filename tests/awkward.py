"""A small edge-case dataset with far more malformed values and skew than real crawls.

All data is synthetic, including the corrupt values and proxy addresses.
"""

import datetime as dt
import random

from ledgermill.vocabulary import TOP_LINES
from tests.support import make_fact, make_fact_file_rows, utc_timestamp

EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "7",
    "\u300000007",
    "00007\t",
    "7.0",
    "t7",
    "１２",
    "1234567",
]
RARE_CODES = [f"{number:05d}" for number in range(900, 908)]
EDGE_CASE_PERIODS = [
    None,
    "--",
    "2024-12-31",
    "24/12/31",
    "24-02-30",
    "99-12-31",
    "24-2-29",
    "23-2-28",
    "24-12-28",
]
EDGE_CASE_YEAR_ENDS = [None, "--", "12月", "13-01", "0-31", "2-28", "6-30"]
EDGE_CASE_VALUES = [
    None,
    "--",
    "",
    "0",
    "12%",
    "1,234万",
    "(3万)",
    "inf",
    "1e3",
    " 2.5万 ",
    "约3亿",
    "5万亿",
    "1d",
]
EDGE_CASE_LABELS = [None, "", "a_b", "𠀀", "～", "长" * 300]
FAILURE_REASONS = [
    "Exceeded maximum retry attempts",
    "Fund page",
    "Page not found",
    "",
    "a: b",
]
PERIODS = [
    "20-12-31",
    "21-12-31",
    "22-06-30",
    "22-12-31",
    "23-06-30",
    "23-12-31",
    "24-06-30",
    "24-12-31",
]
LINES = {
    "zyzb": [("规模", "营业额"), ("规模", "雇员")],
    "zcfzb": [
        ("流动", name)
        for name in ("现金", "存货", "应收", "预付", "票据", "其他", "流动合计")
    ],
    "lrb": [],
    "xjllb": [("经营", "除税前溢利")],
}


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    codes = [f"{number:05d}" for number in range(1, 19)]
    proxies = [f"192.0.2.{number}:80" for number in range(6)]
    start = utc_timestamp("2025-09-30T23:00:00")

    def random_timestamp():
        return start + dt.timedelta(seconds=60 * rng.randrange(130))

    attempts = [
        {
            "attempt_id": i * 3,
            "run_id": rng.randrange(3),
            "stock_code": rng.choice(["00001"] * 12 + codes + EDGE_CASE_CODES),
            "attempt_no": rng.randrange(5),
            "pool_size": rng.randrange(2, 4),
            "proxy": rng.choice(proxies[:1] * 4 + proxies + [None]),
            "started_at": random_timestamp(),
            "status": rng.choice([200, 403, 429, 500, None]),
            "latency": rng.choice([None, 0.0, 1.5, rng.random()]),
            "error": rng.choice([None, "refused", "refused\ndetails", "timeout", ""]),
        }
        for i in range(400)
    ]
    listed_codes = (
        codes[:3]
        + ["8426"]
        + codes[2:15]
        + EDGE_CASE_CODES
        + ["08426"]
        + [str(n) for n in range(900, 1150)]
    )
    failed_codes = rng.choices(codes + RARE_CODES + EDGE_CASE_CODES[1:], k=40)
    log_lines = [
        f"{code}{rng.choice(':::：')} {rng.choice(FAILURE_REASONS)}"
        for code in failed_codes
    ]
    return {
        "raw_facts": _make_raw_facts(rng, codes),
        "stock_master": [
            (n * n * 10**9, code, rng.choice(["甲", "乙", None]))
            for n, code in enumerate(listed_codes)
        ],
        "failure_log": [
            (n * 7, line) for n, line in enumerate(log_lines + ["", "00001"])
        ],
        "proxy_list": list(
            enumerate(
                ["title", "", " \t", "a", "b", f" {proxies[2]}\xa0", *proxies[:5], "a"]
            )
        ),
        "proxy_probes": [
            (
                n,
                rng.choice(proxies),
                rng.randrange(4),
                random_timestamp(),
                rng.choice([200, 500, None]),
                1.0,
                None,
            )
            for n in range(16)
        ],
        "fetch_attempts": attempts + attempts[:1] * 150 + rng.sample(attempts, 40),
        "statement_pages": [
            (
                n**3,
                rng.choice(["1"] * 9 + codes[:6] + RARE_CODES + EDGE_CASE_CODES),
                random_timestamp(),
                _make_company_page(rng),
            )
            for n in range(90)
        ],
        "listing_pages": [
            _make_listing_page(rng, page_id, codes[10:] + EDGE_CASE_CODES)
            for page_id in range(21)
        ],
        "wide_statements": [
            _make_wide_statement(rng, table_id) for table_id in range(150)
        ],
    }


def _make_raw_facts(rng, codes):
    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.02 else value

    def generate_facts(code, statement, periods):
        # The last three codes duplicate the amounts of the first three.
        size = (int(code) - 1) % 15 + 1
        lines = LINES[statement] + [
            (label, label)
            for statement_type, label in TOP_LINES.values()
            if statement_type == statement
        ]
        for line_index, (group, name) in enumerate(lines):
            for period in periods:
                amount = (size + line_index) * (
                    int(period[:2]) - 15
                ) + size * line_index % 7
                yield make_fact(
                    maybe_corrupt(code, EDGE_CASE_CODES),
                    maybe_corrupt(period, EDGE_CASE_PERIODS),
                    (
                        (maybe_corrupt(group, EDGE_CASE_LABELS), name)
                        if line_index % 2
                        else (group, maybe_corrupt(name, EDGE_CASE_LABELS))
                    ),
                    maybe_corrupt(f"{amount}.25万", EDGE_CASE_VALUES),
                    (
                        None
                        if statement == "zyzb"
                        else maybe_corrupt("12-31", EDGE_CASE_YEAR_ENDS)
                    ),
                    maybe_corrupt("港元" if size % 4 else None, [None, "美元"]),
                )

    rows = []
    write_times = [
        "2025-01-31T23:59:59",
        "2025-03-01",
        "2025-03-01",
        "2025-09-30T23:59:59",
        "2025-10-01",
    ]
    for run, written_at in enumerate(write_times):
        for statement in LINES:
            stocks = rng.sample(codes, 16 if run == 0 else 3)
            periods = (
                PERIODS
                if run == 0
                else [*rng.sample(PERIODS, 3), "17-12-31", f"25-0{run + 3}-30"]
            )
            facts = [
                row
                for code in stocks
                for row in generate_facts(code, statement, periods)
            ]
            facts += [
                make_fact(code, "24-12-31", "其他", "1")
                for code in rng.sample(RARE_CODES, 1)
            ]
            rows += make_fact_file_rows(
                f"{statement}_{run}.csv", facts + facts[:5], written_at
            )
    # Hot key: one fact accounts for a third of all rows, in a file still being appended to on October 1.
    hot_key_facts = [
        make_fact("1", "23-12-31", "营业额", rng.choice(["1万"] * 9 + ["2万", None]))
        for _ in rows[::2]
    ]
    skewed_rows = make_fact_file_rows(
        "lrb",
        hot_key_facts + list(generate_facts("00002", "lrb", PERIODS)),
        "2025-09-01",
    )
    skewed_rows[0] |= {
        "written_at": utc_timestamp("2025-11-01"),
        "metric_name": "新项目",
    }
    return (
        rows
        + skewed_rows
        + make_fact_file_rows("LRB_1.csv", hot_key_facts[:3])
        + make_fact_file_rows("lrbx_1.csv", hot_key_facts[:3])
    )


def _make_wide_statement(rng, table_id):
    statement = rng.choice(["zyzb", "zcfzb", "lrb", "xjllb", "zcfzb", "lrb", "other"])
    has_title = statement in ("lrb", "xjllb")
    labels = ["甲", "乙", "甲_乙", "甲总额", "甲合计", "年结日", "_", ""]
    rows = [["标题"] * 3] * has_title + [
        ["报表截止日" if has_title else "截止日期", "24-12-31", None]
    ]
    rows += [["年结日", "12-31"]] * (rng.random() < 0.7)
    for _ in range(rng.randrange(12)):
        label = rng.choice(labels)
        rows.append(
            [label, rng.choice([label, "1万", "2万", None]), "3万"][
                : rng.choice([1, 2, 3, 3, 3])
            ]
        )
    if rng.random() < 0.15:
        rows.insert(
            rng.randrange(len(rows) + 1), rng.choice([None, [], [None, None], ["日期"]])
        )
    n_header = rng.choice([0, 1, 2, 2, 2, 3])
    return (
        table_id,
        rng.choice(EDGE_CASE_CODES),
        statement,
        "港元",
        rows[:n_header],
        rows[n_header:],
    )


def _make_html_table(rng, table_class, header_rows, body_rows):
    def render_rows(tag, cells_by_row):
        closing_tag = rng.choice(["", f"</{tag}>"])
        return "".join(
            "<tr>" + "".join(f"<{tag}>{cell or ''}{closing_tag}" for cell in row)
            for row in cells_by_row
        )

    return f'<table class="x {table_class}">{render_rows("th", header_rows)}{render_rows("td", body_rows)}</table>'


def _make_company_page(rng):
    parts = [
        rng.choice(
            ["<p>币种：港元</p>"] * 8
            + ["", "<p>币种：美元</p>", "<div class=empty></div>", "基金概况"]
        )
    ]
    for statement, lines in LINES.items():
        has_title = statement in ("lrb", "xjllb")
        periods = rng.choices(PERIODS + EDGE_CASE_PERIODS, k=rng.randrange(4))
        rows = [["标题"]] * has_title + [
            ["报表截止日" if has_title else "截止日期", *periods]
        ]
        rows += [["年结日", "12-31", "12-31", rng.choice(EDGE_CASE_YEAR_ENDS)]] * (
            statement != "zyzb"
        )
        for label in rng.choices(
            ["营业额", "毛利", *map("_".join, lines)] * 12 + [None], k=rng.randrange(5)
        ):
            rows.append(
                [
                    label,
                    *rng.choices(
                        ["8.25万", "9.25万", "1,000", "N/A", *EDGE_CASE_VALUES],
                        k=len(periods),
                    ),
                ]
            )
        table = _make_html_table(rng, "commonTable", rows[:2], rows[2:])
        parts.append(f'<div class="content content_{statement}">{table}</div>')
    return rng.choice(["".join(parts) + "基金代码"] * 8 + ["".join(parts[:3]), None])


def _make_listing_page(rng, page_id, codes):
    """Build a listing page. Only the last page has the latest date; the previous date has only null codes."""
    day = dt.date(2025, 1, 1 + (page_id if page_id > 18 else page_id % 6))
    stocks = [
        [
            rng.choice(["甲", "甲", "乙", None]),
            None if page_id == 19 else rng.choice(codes),
        ]
        for _ in range(9)
    ]
    header = ["股份簡稱", "Code" if page_id == 3 else "股份代號"]
    return (
        page_id,
        day,
        (
            None
            if page_id == 4
            else _make_html_table(rng, "table-stocklist", [header], stocks)
        ),
    )
