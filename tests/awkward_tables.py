"""Small input tables of edge-case values, skewed so that a third of the rows belong to one app.

All data is synthetic, including the malformed lines and contact details.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from storepulse.settings import ANONYMOUS_USER_NAME, SEED_APP_ID
from storepulse.sources import tables
from tests.support import write_table

NORMAL_APP_IDS = [f"org.example.app{index}" for index in range(14)]
EDGE_CASE_APP_IDS = [
    None,
    "",
    " ",
    "None",
    "NA",
    SEED_APP_ID.upper(),
    f"{SEED_APP_ID} ",
    "Ａpp",
    "\U0001f4dd",
    'a,"b"\n',
    "\0",
]
TITLES = [
    None,
    "",
    "None",
    "Alpha",
    "alpha",
    " Alpha ",
    'Say "hi", then\r\nleave',
    "Café",
    "Ａ",
    "\U0001f4dd",
    "#1",
]
TEXTS = [
    *(
        None,
        "",
        "N/A",
        "null",
        " N/A",
        " \t\n",
        "\u00a0\u3000\x1c",
        "\u200b",
        "\U0001f44d\U0001f3fd",
        "end\r",
        "a\\",
    ),
    *(
        '"quoted", and\nbroken\r\nup',
        "line\u2028break",
        "ÜBEL übel",
        "очень плохо",
        "x" * 5000 + " tail crash",
    ),
    *[
        "The sync is broken, sync crash!",
        "Crash after login",
        "The export is great",
        "great, no crash",
    ]
    * 4,
]
DESCRIPTIONS = [
    '<B>No</B>tes &amp;lt; 2 < 3<br>\r\n<ul><li class="f"><b>Sync</b>!</li><li>sync<li>&nbsp;</li><li>is  great</ul>',
    "<li>port</li><LI>ÜBEL</LI><li>24/7</li><link> &quot;x&quot;",
]
HISTOGRAMS = [
    None,
    [],
    [0] * 5,
    [1, 2, 3],
    [1, None, 3, 4, 5],
    [-1, 2, 3, 4, 5],
    [1, 0, 3, 4, 5],
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "2024",
        "2024-02-30 10:00:00",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00\n",
        " 2024-03-01 10:00:00",
    ),
    *(
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-3-1 1:00:00",
        "2024-03-01 10:00:00.5",
        "yesterday",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "1969-12-31 23:59:59",
        "2031-01-01 00:00:00",
    ),
]
RAW_NUMBERS = [
    *(
        None,
        True,
        False,
        0,
        4,
        -4.7,
        4.7,
        1e30,
        2**63,
        2**63 - 1,
        [1],
        {"value": 1},
        "",
        "+",
        "4.7",
        "4,5",
        " -3 ",
    ),
    *(
        "1,000,000+",
        "\u00a0500+",
        "1e+3",
        ".99",
        "$1.99",
        "1d",
        "nan",
        "true",
        "1_000",
        "1e999",
        str(2**63),
        "7\n",
    ),
]
RAW_TIMESTAMPS = [
    *(
        *EDGE_CASE_TIMESTAMPS,
        0,
        False,
        [],
        {},
        1704450030,
        "0",
        "2024-01-05",
        "2024-01-05Z",
        "2024-01-05T10",
        "2024-01-05T10.5",
    ),
    *(
        "2024-01-05T10:20+02:00",
        "2024-01-05T23:20:30.999-0500",
        "2024-01-05 10:20:30,5Z",
        "2024-01-05T10:20.5",
    ),
]
CSV_HEADERS = [
    "app_id,app_name,reviewId,userName,score,content,thumbsUpCount,at",
    "at,thumbsUpCount,content,score,app_id,appVersion",
    "content,Score,seq,app_id",
]
CSV_NUMBERS = [
    "",
    "4",
    " 4 ",
    "+4.5",
    "-2.9",
    "1e2",
    "4,5",
    "12+",
    "1d",
    "inf",
    "NaN",
    "1e30",
    "\t4",
    "5.",
]


class RowGenerator:
    """Generate random table rows, deterministically for a given seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def app_id(self) -> str | None:
        return self.pick(
            SEED_APP_ID,
            self.pick(*NORMAL_APP_IDS),
            self.pick(*NORMAL_APP_IDS[:3], *EDGE_CASE_APP_IDS),
        )

    def time(self) -> datetime:
        day_offset = self.pick(68, 69, 69, 70, 160, self.random.randrange(200))
        return datetime(2024, 1, 1) + timedelta(
            days=day_offset, hours=self.random.randrange(24), seconds=self.pick(0, 0, 1)
        )

    def exact_time(self) -> datetime:
        return self.time() + timedelta(microseconds=self.pick(0, 0, 500_000))

    def places(self, count: int) -> list[int]:
        """Return unique, widely spaced sequence numbers in random order. Values may be negative."""
        return self.random.sample(range(-(2**26), 2**40, 2**20 + 1), count)

    def review(self) -> dict:
        return {
            "review_id": self.pick(
                self.pick(None, "", "r0", "r0"), *[f"r{self.random.randrange(900)}"] * 4
            ),
            "user_name": self.pick(
                None,
                "",
                ANONYMOUS_USER_NAME,
                "NA",
                *[f"user {self.random.randrange(40)}"] * 8,
            ),
            "score": self.pick(None, -1, 0, 6, 1, 1, 1, 2, 3, 4, 5, 5, 5),
            "content_text": self.pick(*TEXTS),
            "thumbs_up_count": self.pick(None, -1, 0, 0, 0, 1, 2, 7, 10**12),
            "app_version": self.pick(
                None, "4.9.3", "4.10.0", "04.10.0", "4.10", "1.2.3\n", "1234567890.0.0"
            ),
            "replied_at": self.pick(None, self.exact_time()),
            "app_id": self.app_id(),
        }

    def app_reviews(self) -> list[dict]:
        rows = []
        for seq in self.places(900):
            row = self.review() | {
                "seq": seq,
                "app_name": self.pick(*TITLES),
                "collected_at": self.time(),
            }
            row["at_text"] = self.pick(
                self.pick(*EDGE_CASE_TIMESTAMPS), *[str(self.time())] * 5
            )
            if str(row["at_text"]).startswith("2024-06-09"):
                row["score"] = self.pick(1, 1, 2)
            if row["app_id"] == NORMAL_APP_IDS[-1]:
                row |= {"score": None, "at_text": None}
            if row["app_id"] in NORMAL_APP_IDS[6:]:
                row["review_id"] = f"{row['app_id']}/{row['review_id']}"
            rows.append(row)
        return rows

    def app_listings(self) -> list[dict]:
        category = {"category_name": "Tools", "category_id": None}
        rows = [
            {
                "listing_id": listing_id,
                "app_id": self.app_id(),
                "fetched_at": self.exact_time(),
                "title": self.pick(self.pick(*TITLES), "Alpha", "Alpha"),
                "developer": self.pick(None, "", *["Acme"] * 3, " ACME "),
                "developer_email": self.pick(
                    None, " ", f"help@{self.random.randrange(200)}.example"
                ),
                "developer_address": self.pick(None, None, "acme"),
                "score": self.pick(None, 0.0, 4.25, 1 / 3 + 1, float("nan"), 1e-7),
                "ratings": self.pick(None, 12, 2**62),
                "installs": self.pick(
                    None, "", "unknown", " 1,000+ ", "1000", "-5", "9" * 20, "\u00a050+"
                ),
                "genre": self.pick(None, "", *["Tools"] * 6, "tools"),
                "price": self.pick(None, *[0.0] * 6, 1.99, -1.0, float("inf")),
                "histogram": self.pick(*HISTOGRAMS),
                "categories": self.pick(
                    None,
                    [],
                    [None, category, category],
                    [{"category_name": ""}, {"category_id": "X"}],
                ),
                "screenshots": self.pick(None, [], [None, "one.png"]),
                "description_html": self.pick(self.pick(*TEXTS), *DESCRIPTIONS),
            }
            for listing_id in self.places(150)
        ]
        for row in rows:
            if row["app_id"] in NORMAL_APP_IDS[6:]:
                row |= {
                    "developer": f"Studio {row['app_id'][-1]}",
                    "developer_address": None,
                }
        return [
            row
            for row in rows
            if row["app_id"] not in (NORMAL_APP_IDS[4], SEED_APP_ID.upper(), " ")
        ]

    def search_hits(self) -> list[dict]:
        rows = [
            {
                "search_id": search_id,
                "phrase": self.pick("notes", " Notes ", "diary", f"rare {search_id}"),
                "hit_rank": hit_rank,
                "app_id": self.app_id(),
                "searched_at": self.time(),
            }
            for search_id in range(40)
            for hit_rank in self.random.sample(
                [1, 2, 3, 10, 11, 40, 41, 50], self.random.randint(1, 4)
            )
        ]
        return rows + rows[::7]

    def review_pages(self) -> list[dict]:
        def make_page(
            app_id: str, page_no: int, num_reviews: int | None, **overrides
        ) -> dict:
            reviews = [
                self.review() | {"written_at": self.pick(None, self.exact_time())}
                for _ in range(num_reviews or 0)
            ]
            reviews = (
                None
                if num_reviews is None
                else [self.pick(None, *[review] * 20) for review in reviews]
            )
            return {
                "app_id": app_id,
                "page_no": page_no,
                "reviews": reviews,
                "next_token": f"t{page_no}",
                **overrides,
            }

        rows = [make_page(SEED_APP_ID, 3 * page_no, 45) for page_no in range(1, 26)]
        rows += [make_page(NORMAL_APP_IDS[0], page_no, 200) for page_no in range(1, 6)]
        rows.append(make_page(NORMAL_APP_IDS[0], 6, 3, error_text="after the cap"))
        for app_id in [*NORMAL_APP_IDS[1:], *EDGE_CASE_APP_IDS[1:]]:
            for _ in range(self.random.randrange(7)):
                error_fields = {"error_text": self.pick("", "503")}
                page_overrides = self.pick(
                    *[{}] * 9, {"next_token": None}, {"next_token": ""}, error_fields
                )
                rows.append(
                    make_page(
                        app_id,
                        self.random.randint(1, 6),
                        self.pick(None, 0, *range(1, 12)),
                        **page_overrides,
                    )
                )
        rows = [
            row | {"page_id": page_id, "fetched_at": self.time()}
            for row, page_id in zip(rows, self.places(999))
        ]
        return rows + rows[::5]

    def lines(self, records: list[dict]) -> list[dict]:
        def make_json_line(record: dict) -> str:
            sampled_fields = {
                key: value
                for key, value in record.items()
                if self.random.random() < 0.9
            }
            text = json.dumps(sampled_fields, ensure_ascii=self.pick(True, False))
            malformed_lines = (text[:-1], text + text, f"{text} x", f"{text}]")
            invalid_line = self.pick(
                "", " \t", "null", "[1]", '"text"', "no json", *malformed_lines
            )
            return self.pick(invalid_line, f"\u00a0 {text}\t\x1f", *[text] * 6)

        return [
            {"seq": seq, "line_text": make_json_line(record)}
            for seq, record in zip(self.places(999), records)
        ]

    def raw_apps(self) -> list[dict]:
        def make_record() -> dict:
            numeric_fields = {
                key: self.pick(*RAW_NUMBERS)
                for key in ("score", "ratings", "installs", "price")
            }
            text_fields = {
                key: self.pick(*TITLES, 7, 5.0, True)
                for key in ("title", "developer", "genre")
            }
            return {
                "appId": self.app_id(),
                **text_fields,
                **numeric_fields,
                "nested": {"appId": "inner", "score": 1},
            }

        return self.lines([make_record() for _ in range(200)])

    def raw_reviews(self) -> list[dict]:
        def make_record() -> dict:
            return {
                "appId": self.app_id(),
                "reviewId": self.pick("r1", "", 12),
                "userName": self.pick(None, "Ann", False),
                "score": self.pick(
                    self.pick(*RAW_NUMBERS[:7], "4", "4.5", "five"), 1, 5
                ),
                "content": self.pick(*TEXTS),
                "thumbsUpCount": self.pick(
                    *(value for value in RAW_NUMBERS if value != 2**63 - 1)
                ),
                "at": self.pick(self.pick(*RAW_TIMESTAMPS), str(self.time())),
                self.pick("device", *["AppId"] * 30): [],
            }

        return self.lines([make_record() for _ in range(400)])

    def review_csv_records(self) -> list[dict]:
        values_by_column = {
            "score": CSV_NUMBERS,
            "thumbsUpCount": CSV_NUMBERS,
            "at": EDGE_CASE_TIMESTAMPS,
            "app_id": EDGE_CASE_APP_IDS,
        }
        rows = []
        for seq in self.places(300):
            header = self.pick(*CSV_HEADERS)
            fields = [
                self.pick(*values_by_column.get(name, TEXTS + TITLES))
                for name in header.split(",")
            ]
            buffer = io.StringIO()
            writer = csv.writer(
                buffer, quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
            )
            writer.writerow(fields[: self.pick(0, 1, 3, 9, 9)])
            rows.append(
                {
                    "seq": seq,
                    "header_line": header,
                    "record_text": buffer.getvalue().removesuffix("\r\n"),
                }
            )
        return rows


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> Path:
    """Generate all input tables and write them to ``output_dir``."""
    generator = RowGenerator(seed)
    for table in tables.ALL_TABLES:
        write_table(output_dir, table, getattr(generator, table.name)())
    return output_dir
