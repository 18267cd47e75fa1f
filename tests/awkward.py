"""A small input dataset that covers the edge cases of every rule.

All names, codes and malformed values here are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_inputs

# Covers two labels for the same month, padding, gaps, a year boundary and unparseable labels.
MONTH_LABELS = (
    "August 2025",
    "November 2025",
    "December 2025",
    "January 2026",
    "February 2026",
    "feb 2026",
    "\xa0MARCH 2026\t",
    "April 2026",
    "Sept 2025",
    "2026/04=?",
    "",
)
ACCOUNTS = ("CHAIN_A", "CHAIN_B", "CHAIN_C")
STORE_CODES = (
    None,
    "",
    "5",
    "05",
    "005",
    "HUB",
    "HUB",
    "HUB",
    "7",
    "8",
    "9",
    "10",
    "11",
    "12",
)
STORE_NAMES = (
    None,
    "",
    "NORTH",
    "north",
    "ÉST",
    'SOUTH, "OLD"',
    "𝔚EST",
    "ＷEST",
    " PADDED ",
)
STATES = (None, "VELMORA", "VELMORA", "OSKAVIA", "NORTH TARQUEL", "UNASSIGNED")
CITIES = (None, "", "PORT", "PORT", "HILL")
PRODUCT_CODES = (None, "", *(f"{number:03}" for number in range(30)))
PRODUCT_NAMES = (
    None,
    "",
    "NA",
    "null",
    "LINE\nBREAK",
    "RETURN\r\nAND\rMORE",
    'BACK\\SLASH\\"',
    "#गोली",
    *(f"PILL {number}" for number in range(40)),
)
CATEGORIES = (
    None,
    "",
    "HEART",
    "HEART",
    "heart",
    "HEART ",
    "SUGAR",
    "GUT",
    "BLANK",
    "NEW",
)
QUANTITIES = (None, "-2", "0", "0", "1", "1", "1", "2", "0.5")
COSTS = (None, "0", "-0.40", "10", "10", "20", "33.33", "1000", "123456789.01")
RAW_NUMBERS = (
    *(
        None,
        "",
        " ",
        "NaN",
        "1,250",
        "1d",
        "-",
        "3.5.0",
        "１２",
        "1e",
        "Infinity",
        "0x10",
    ),
    *(
        "+7",
        ".5",
        "12.",
        "2.5E+1",
        "1e2",
        "-3",
        "0",
        "-0",
        "\xa04\t",
        "3",
        "8",
        "20000",
    ),
    *(
        "1.015",
        "0.125",
        "-0.004",
        "0.004",
        "1.00005004",
        "0.0000001",
        "999999999999.994",
        "1e12",
    ),
)
RAW_CODES = (
    None,
    " ",
    "5",
    "005",
    "5.0",
    " 05.0\xa0",
    "10.05",
    ".0",
    "000",
    "7",
    "8",
    "9",
    "x1",
)
RAW_NAMES = (
    None,
    "\t",
    "new port",
    "NEW  PORT\xa0",
    "Mansion\nRoad",
    "hillé",
    "NEW PORTS",
    "ZED",
)
RAW_PINCODES = (
    None,
    "",
    "nan",
    "None",
    "#N/A",
    "011001",
    "011001.0",
    " 560001",
    "999999",
    "12",
)
RAW_LOCATIONS = (None, " ", "Velmora", " oskavia　", "Zoëtown", "गाँव")
RECEIVED_TIMESTAMPS = (
    datetime(2026, 5, 3, 9),
    datetime(2026, 5, 3, 9, 0, 0, 1),
    datetime(2026, 6, 20),
)
FEED_MONTH_LABELS = ("April 2026", "May 2026", "June 2026", "jun 2026", "2026/04=?", "")

_FEED_A_HEADERS = (
    *("c_br_code", "c_name", "State", "City", "c_item_code", "c_name", "c_mfac_name"),
    *(
        "item_category_class_name",
        "n_bal_qty",
        "n_bal_qty",
        "n_pur_amt",
        "n_mrp_amt",
        None,
    ),
)
_FEED_C_OPTIONAL_HEADERS = (
    "Category",
    "Cat_Class_Name",
    "Manufacturer_Name",
    "MFG_GR_name",
    "category",
    None,
)


def write_edge_case_inputs(
    data_dir: Path, seed: int = 1, num_lines: int = 3_000
) -> str:
    """Write every input table, sampling values at random from the edge-case pools."""
    rng = random.Random(seed)

    def generate_rows(count: int, **column_pools) -> list[dict]:
        row_numbers = rng.sample(range(-count, 3 * count), count)
        return [
            {
                "src_row": row_number,
                **{name: rng.choice(pool) for name, pool in column_pools.items()},
            }
            for row_number in row_numbers
        ]

    def generate_feed(timestamps: tuple, **column_pools) -> list[dict]:
        return generate_rows(
            num_lines // 6,
            report_month=FEED_MONTH_LABELS,
            received_at=timestamps,
            **column_pools,
        )

    feed_a = generate_feed(RECEIVED_TIMESTAMPS[:1])
    for row in feed_a:
        header = rng.sample(_FEED_A_HEADERS, rng.randint(10, len(_FEED_A_HEADERS)))
        pools = [
            RAW_NUMBERS if f"{name}".startswith("n_") else RAW_CODES + RAW_NAMES
            for name in header
        ]
        cells = [rng.choice(pool) for pool in pools]
        row |= {
            "sheet_header": header,
            "cells": cells[: rng.choice((0, 9, 13, 13, 13))],
        }

    load_times = [
        datetime(2026, 3, 10, 23, 59) + timedelta(minutes=offset)
        for offset in (-9999, 0, 1)
    ]
    return write_inputs(
        data_dir,
        stock_history=generate_rows(
            num_lines,
            report_month=MONTH_LABELS,
            account_name=ACCOUNTS,
            store_code=STORE_CODES + tuple(f"RARE{number}" for number in range(6)),
            store_name=STORE_NAMES,
            pincode=(None,) * 80 + ("011001", "011002", ""),
            state=STATES,
            city=CITIES,
            product_code=PRODUCT_CODES,
            product_name=PRODUCT_NAMES,
            category=CATEGORIES,
            manufacturer_name=(None, "ACME & CO., LTD"),
            stock_qty=QUANTITIES,
            stock_cost_value=COSTS,
            stock_mrp_value=COSTS,
            loaded_at=load_times,
        ),
        feed_a=feed_a,
        feed_b=generate_feed(
            RECEIVED_TIMESTAMPS,
            **dict.fromkeys(("storeid", "productid"), RAW_CODES),
            **dict.fromkeys(("storename", "productname", "auditform"), RAW_NAMES),
            **dict.fromkeys(("state", "city", "manufacturername"), RAW_LOCATIONS),
            **dict.fromkeys(
                ("availableqty", "cost_value_e_tax", "mrp_value"), RAW_NUMBERS
            ),
            pincode=(*RAW_PINCODES, ".0"),
        ),
        feed_c=generate_feed(
            RECEIVED_TIMESTAMPS[1:],
            sheet_header=[
                rng.sample(_FEED_C_OPTIONAL_HEADERS, rng.randint(0, 5))
                for _ in range(20)
            ],
            **dict.fromkeys(("brcode", "i_code"), RAW_CODES),
            **dict.fromkeys(
                ("brname", "i_name", "category", "manufacturer_name"), RAW_NAMES
            ),
            **dict.fromkeys(("cat_class_name", "mfg_gr_name"), RAW_LOCATIONS),
            **dict.fromkeys(("stkqty", "stkvalue"), RAW_NUMBERS),
        ),
        workbooks=[
            {
                "workbook_id": -index,
                "file_name": "a.xlsx",
                "file_kind": "?",
                "file_bytes": corrupt_bytes,
            }
            for index, corrupt_bytes in enumerate(
                (b"", b"PK", b"", b"PK\0", b"", b"pk")
            )
        ],
        store_map=generate_rows(
            50,
            chain_name=("CHAIN_C", " chain_c\xa0", "Chain_C", "CHAIN_A", None),
            branch=(None, "5", "Z:Y:005", "Z:7.0", "ZONE:", "105", "8"),
            br_name=RAW_NAMES,
            pincode=RAW_PINCODES,
        ),
        store_fallback=generate_rows(
            8,
            store_code=(*RAW_CODES, "NA", " #N/A"),
            pincode=(*RAW_PINCODES, "NULL", "nan.0"),
            **dict.fromkeys(("state", "district"), (*RAW_LOCATIONS, "n/a", "Na")),
        ),
        pincode_master=generate_rows(
            20,
            pin_code=(None, " ", "nan", "011001", "011001.0", "560001\xa0", "12"),
            **dict.fromkeys(("state", "district"), RAW_LOCATIONS),
        ),
        sku_reference=generate_rows(
            110,
            account_name=(*ACCOUNTS, None),
            product_code=PRODUCT_CODES,
            sku_no=(
                None,
                None,
                "SKU Not Found",
                "SKU Not Found",
                *(f"K{n}" for n in range(40)),
            ),
            product_name=PRODUCT_NAMES,
            manufacturer_name=(None, "ACME"),
        ),
        category_map=[
            {"category": category, "clean_therapy_area": area}
            for category, area in (
                ("HEART", "CARDIAC"),
                ("HEART", "OTHERS"),
                ("SUGAR", "DIABETES"),
                ("GUT", "GASTRO"),
                ("BLANK", None),
                ("BLANK", "PAIN"),
                (None, "PAIN"),
                ("", "DERMA"),
                ("UNUSED", "PAIN"),
            )
        ],
        place_keywords=[
            {
                "priority": priority,
                "keyword": keyword,
                "city": f"{keyword} CITY",
                "state": "S",
            }
            for priority, keyword in enumerate(
                ("port", "PORTS", "PORT", "NEW PORT", "SION", "É")
            )
        ],
    )
