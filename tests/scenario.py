"""Eleven stock lines whose results can be verified by hand. April is intentionally missing."""

from tests.support import make_stock_line

_STORE_ACCOUNTS = {
    "ST1": "CHAIN_A",
    "ST2": "CHAIN_B",
    "ST3": "CHAIN_B",
    "ST4": "CHAIN_C",
}
_STORE_LOCATIONS = {
    "ST1": ("EAST", "PORT"),
    "ST2": ("WEST", "PORT"),
    "ST3": ("WEST", "HILL"),
}
_PRODUCT_CATEGORIES = {"PR1": "CARDIO", "PR2": "GASTRO", "PR3": "MISC", "PR4": "GASTRO"}

STOCK_LINES = [
    make_stock_line(
        month,
        store,
        product,
        qty,
        cost,
        account_name=_STORE_ACCOUNTS[store],
        pincode=pincode,
        category=_PRODUCT_CATEGORIES[product],
        **dict(zip(("state", "city"), _STORE_LOCATIONS.get(store, ()))),
    )
    for month, store, pincode, product, qty, cost in (
        ("March 2026", "ST1", None, "PR1", 6, 600),
        ("May 2026", "ST1", None, "PR1", 8, 800),
        ("May 2026", "ST1", None, "PR1", 4, 400),
        ("June 2026", "ST1", None, "PR1", 12, 1600),
        ("May 2026", "ST2", "011002", "PR2", 5, 500),
        ("June 2026", "ST2", "011001", "PR2", 3, 300),
        ("June 2026", "ST2", None, "PR3", 1, 50),
        ("May 2026", "ST3", "560001", "PR3", 0, 0),
        ("May 2026", "ST3", "560001", "PR2", 2, 200),
        ("June 2026", "ST2", None, "PR4", 2, 50),
        ("June 2026", "ST4", "400001", "PR1", -2, -200),
    )
]

CATEGORY_MAP = [
    {"category": "CARDIO", "clean_therapy_area": "HEART"},
    {"category": "GASTRO", "clean_therapy_area": "GUT"},
]
