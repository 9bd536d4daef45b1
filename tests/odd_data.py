"""Generate small synthetic input tables with a high proportion of edge-case values and ties."""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tests.support import (
    make_file_rows,
    make_catalog_response,
    make_response_rows,
    make_batch_row,
    ticket,
)

NBSP = "\N{NO-BREAK SPACE}"

TAGS = [None, "", "T1", "T2", "t1", "T1 "]
DAYS = [
    "2020-12-31",
    "2021-01-01",
    "2021-02-28",
    "2023-01-31",
    "2023-02-01",
    "2023-12-30",
    "2023-12-31",
]
DAYS += ["2024-01-01", "2024-01-02", "2024-02-29"]
CODES = [None, 0, 0, 1, 2, 3, -4]
DESCRIPTIONS = [
    None,
    "",
    " A ",
    "A",
    "a",
    "É",
    "E-Z",
    "E A",
    "nan",
    'SAY "NO", THEN\r\nGO',
    "#1",
    "😀",
    "～",
]
FINES = [None, None, "0", "-7.50", "0.01", "30", "30", "32.50", "99999999.99"]
TIMES = [
    "",
    "0000",
    "0001",
    "0015",
    "930",
    "1000",
    "1030",
    "1101",
    "2345",
    "2359",
    "2400",
    "1275",
    "-005",
]
TIMES += ["12345", "123\n", "١٢٣٤"]
QUALIFIERS = [None, " ", "NR", " nr ", "NAN", "AT"]
ADDRESSES = [
    None,
    "",
    "NAN",
    "nan",
    "1 ELM ST",
    "1 ELM ST",
    " 1 elm st",
    "1 ELM  ST",
    "1 ELM ST\t",
    "12",
]
ADDRESSES += ["12A ELM ST", "2 ELM ST", "3 weiße gasse", NBSP, "4 OAK RD"]
OFFICERS = [None, "", " ", "O1", "O1", " O1"]
PROVINCES = [None, "", "lk", "LK", "HB"]

TEXT_DATES = [
    None,
    "",
    "N/A",
    "20230230",
    "2023-01-31",
    "20230131.0",
    "2023013",
    "00000101",
    "２０２３０１３１",
]
TEXT_DATES += [
    f"{NBSP}20230131\t",
    "20231231",
    "20240101",
    "20210101",
    "20201231",
    "20221111",
] * 3
TEXT_NUMBERS = [
    None,
    "",
    " ",
    "1",
    "01",
    "+2",
    "-4",
    "2.0",
    "3.7",
    "-0.9",
    "1e0",
    "1.2E2",
    ".5",
    "5.",
    ".",
]
TEXT_NUMBERS += [
    "32.505",
    "-32.505",
    "$35",
    "35,00",
    "NaN",
    "Infinity",
    "35d",
    "0x1F",
    "1_0",
    "9:30",
    "٣",
]
TEXT_NUMBERS += [
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "99999999.995",
    "1e400",
    f"{NBSP}930\n",
    "930",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice
    first_load_time = datetime(2024, 1, 13, 23, 59, 59, 999999, tzinfo=UTC)
    load_times = [
        first_load_time + timedelta(days=days, microseconds=micros)
        for days in (0, 1, 60)
        for micros in (0, 1)
    ]
    attributes = {
        "description": DESCRIPTIONS,
        "fine": FINES,
        "qualifier": QUALIFIERS,
        "officer": OFFICERS,
        "province": PROVINCES,
    }

    raw_rows = []
    for _ in range(700):
        day = choice(DAYS)
        fields = {
            "tag": choice(TAGS),
            "day": day,
            "code": choice(CODES),
            "time": choice(TIMES),
        }
        fields |= {
            "address": choice(ADDRESSES),
            **{name: choice(options) for name, options in attributes.items()},
        }
        for _ in range(choice([1, 1, 2, 4])):
            raw_rows.append(
                ticket(
                    **fields,
                    loaded_at=choice(
                        load_times if day <= "2023-12-31" else load_times[3:]
                    ),
                )
            )
            changed_field = choice(list(attributes))
            fields[changed_field] = choice(attributes[changed_field])
    raw_rows += [
        ticket(f"B{n}", "2023-12-31", time="2345", loaded_at=load_times[n])
        for n in range(3)
    ]
    raw_rows += [
        ticket(f"B{n}", "2024-01-01", time="0015", loaded_at=load_times[n + 3])
        for n in range(3)
    ]
    raw_rows.append(
        ticket(
            day="2022-06-15",
            code=None,
            fine=None,
            time="x",
            qualifier=None,
            address=None,
        )
    )

    batch_rows = [
        make_batch_row(
            choice([2021, 2023, 2024]),
            tag_number_masked=choice(TAGS),
            date_of_infraction=choice(TEXT_DATES),
            infraction_code=choice(TEXT_NUMBERS),
            infraction_description=choice([*DESCRIPTIONS, f"\t B{NBSP}"]),
            set_fine_amount=choice(TEXT_NUMBERS),
            time_of_infraction=choice(TEXT_NUMBERS),
            location1=choice(QUALIFIERS),
            location2=choice(ADDRESSES),
        )
        for _ in range(900)
    ]
    batch_rows += [
        make_batch_row(2020, date_of_infraction="20191231"),
        make_batch_row(2022, date_of_infraction="?"),
    ]

    resources = [
        {"name": "2019 rev. 2025"},
        {"name": "é2018", "url": "a 2021"},
        {"url": "x"},
        {},
        5,
        None,
    ]
    responses = make_response_rows(
        make_catalog_response("a 2021", "b-2021", "Tags_2020", "120150", "c (2023)"),
        make_catalog_response("a 2021"),
        json.dumps({"result": {"resources": resources}, "success": True}),
        make_catalog_response("cut 2030")[:-1],
        make_catalog_response("trailing 2031") + " junk",
        make_catalog_response("closed twice 2032") + "}",
        make_catalog_response("quoted 2033").replace('"', "'"),
        make_catalog_response("failed 2034").replace("true", "false"),
        '{"success": true}',
        "<html></html>",
        "",
        None,
    )
    year_lists = [
        None,
        "",
        " ",
        "2021",
        " 2021 ,21,0021",
        "2021,",
        "20211",
        "2021\n",
        "\t2021",
        "-1",
    ]
    requests = [
        {
            "requested_on": date(year, 1, 1),
            "year_list": year_list,
            "full_refresh": full_refresh,
        }
        for year_list in year_lists
        for year in (2021, 2022)
        for full_refresh in (False, True)
    ]
    searches = [
        {"search_text": text, "sort_by": sort_by, "sort_direction": direction}
        for text in (None, "", "a", "É", "%", " ")
        for sort_by in (None, "description", "fine", "share")
        for direction in (None, "asc", "ASC")
    ]
    return {
        "parking_tickets_raw": raw_rows,
        "ticket_batches": batch_rows,
        "catalog_responses": responses,
        "source_files": make_file_rows(
            {"a 2021": b"", "c (2023)": b"abc", "unlisted": b"x"}
        ),
        "load_requests": [
            {"request_id": n, **request} for n, request in enumerate(requests)
        ],
        "dashboard_searches": [
            {"search_id": n, **search} for n, search in enumerate(searches)
        ],
    }
