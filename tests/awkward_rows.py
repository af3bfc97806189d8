"""Synthetic edge-case rows for the input schemas. Many are intentionally invalid."""

from __future__ import annotations

from marginlens.sources.schemas import CSV_HEADER
from tests.builders import make_correction, make_csv_line, make_message, make_record

MAX_AMOUNT = "99999999999999.99"

EDGE_CASE_STRINGS = [
    None,
    "",
    "   ",
    " padded ",
    "tab\t",
    "\tTab",
    'a "quoted", text',
    '""',
    '"',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "back\\slash\\",
    "\\N",
    "#hash",
    "null",
    "\ufeffmark",
    "nul\x00inside",
    "Éloïse",
    "E\u0301loi\u0308se",
    "ｚｅｎ",
    "😀 smile",
    "long " * 300,
]
LABEL_COLUMNS = (
    "region",
    "city",
    "category",
    "sub_category",
    "product_name",
    "payment_mode",
)

RECORDS = [
    {},
    {},
    *[
        make_record(-100 - i, customer_name=text)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ],
    *[
        make_record(-200 - i, **dict.fromkeys(LABEL_COLUMNS, text))
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ],
    make_record(-1, customer_name="Bo"),
    make_record(-1, customer_name=" Cy"),
    make_record(-1, order_date="2020-01-01", quantity=0),
    make_record(-2, region=None),
    make_record(-2, region=""),
    *[make_record(-3)] * 40,
    make_record(
        -4, customer_name="Never Pays", discount="100", sales="0", profit="-80"
    ),
    make_record(
        -5,
        customer_name="Pays A Cent",
        sales="0.01",
        profit=f"-{MAX_AMOUNT}",
        category="Vast",
    ),
    make_record(
        -6,
        quantity=2**31 - 1,
        unit_price="999999999999.99",
        sales=MAX_AMOUNT,
        category="Vast",
    ),
    make_record(-7, unit_price="0", discount="0.01"),
    make_record(-8, customer_name="Early Bird", order_date="1969-12-31"),
    make_record(-9, order_date="2024-10-14"),
    make_record(-9, order_date="2024-10-15"),
    make_record(2**63 - 1, order_date="2024-12-15"),
    make_record(-(2**63), order_date="2024-02-29"),
]

MESSAGES = [
    {"message_id": -1, "received_at": "2025-01-01 00:00:00"},
    *[make_message(-2, "2025-02-01 23:59:59.999999", -1, customer_name="  Di")] * 3,
    make_message(-3, "2025-02-01 10:00:00", -1, customer_name="Al"),
    make_message(
        -4,
        "2025-02-01 10:00:00",
        -8,
        customer_name="Moved Away",
        order_date="1969-11-30",
    ),
    make_message(-5, "2025-02-08 23:59:59", -20, order_date="2025-02-01", region=None),
    make_message(-6, "2025-02-09 00:00:00", -21, order_date="2025-02-01"),
    make_message(-7, "1969-12-31 23:30:00", -22, order_date="1969-12-24"),
    make_message(-8, "2025-03-01 00:00:00", -3, city=" Arden"),
]

CORRECTIONS = [
    make_correction(-1, "2025-02-08 10:00:00", "cancel", -1),
    make_correction(-2, "2025-02-08 10:00:00.000001", "replace", -1, sales="5"),
    make_correction(-3, "2025-03-01 00:00:00", "replace", -3, sales=None),
    make_correction(-4, "2025-03-01 00:00:00", "cancel", None),
    make_correction(-5, "2025-03-01 00:00:00", "Cancel", -4),
    make_correction(-6, "2025-03-02 00:00:00", "cancel", -5),
    make_correction(-7, "2025-03-02 00:00:00", "replace", -5),
    make_correction(-8, "2025-03-02 00:00:00", "replace", -30, customer_name=" New "),
]

# CSV export lines mapped to their expected rejection reason, or None if the line loads.
CSV_LINE_CASES = {
    make_csv_line(-1): None,
    make_csv_line(
        '"-2"', product_name='"a ""b"", c"', city='""', region=" x ", discount="5.005"
    ): None,
    make_csv_line(-3, quantity="-007", sales="", profit="-0.005"): None,
    make_csv_line(-4, product_name='"' + 'long ""text"", ' * 2_000 + '"'): None,
    "," * 13: None,
    make_csv_line(-5) + ",": "shape",
    make_csv_line(-6).rsplit(",", 1)[0]: "shape",
    make_csv_line(-7, payment_mode='"open'): "shape",
    make_csv_line(-8, city='in"side'): "shape",
    make_csv_line(-9, city='"closed"early'): "shape",
    "   ": "shape",
    "# a comment": "shape",
    CSV_HEADER: "order_id",
    make_csv_line(2**63): "order_id",
    make_csv_line(-10, order_date="2023-02-29"): "order_date",
    make_csv_line(-11, order_date="2024-3-1", quantity="x"): "order_date",
    make_csv_line(-12, quantity="+1"): "quantity",
    make_csv_line(-13, quantity="2.0"): "quantity",
    make_csv_line(-14, quantity="٣"): "quantity",
    make_csv_line(-15, unit_price='"1,200"'): "unit_price",
    make_csv_line(-16, discount="999.995"): "discount",
    make_csv_line(-17, sales="1e3"): "sales",
    make_csv_line(-18, sales=".5"): "sales",
    make_csv_line(-19, profit=" 1"): "profit",
}

FILTERS = [
    {"filter_id": -1},
    {"filter_id": -2, "order_id": -1},
    {"filter_id": -3, "order_id": -1, "customer_name": " Cy"},
    {"filter_id": -4, "customer_name": ""},
    {"filter_id": -5, "customer_name": "ÉLOÏSE ", "discount": "0"},
    {"filter_id": -6, "region": "", "date_to": "2024-03-01"},
    {
        "filter_id": -7,
        "customer_name": "Ann Lee",
        "date_from": "2024-03-02",
        "date_to": "2024-03-01",
    },
]

_BASE_OFFER = {
    "wave": 1,
    "customer_name": " ANN LEE",
    "discount": "5",
    "sales": "9",
    "discount_amount": "1",
    "profit": "2",
}
_OFFER_OVERRIDES = [
    {},
    {},
    {"discount": "7.5"},
    {"sales": "-1"},
    {"sales": None},
    {"customer_name": None},
]
OFFERS = [
    {**_BASE_OFFER, "offer_id": -i, **overrides}
    for i, overrides in enumerate(_OFFER_OVERRIDES, start=1)
]

EDGE_CASE_ROWS = {
    "order_records": RECORDS,
    "order_feed": MESSAGES,
    "order_corrections": CORRECTIONS,
    "order_csv_lines": [
        {"file_name": "_odd shop/ü+1%.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate([CSV_HEADER, "", *CSV_LINE_CASES], start=1)
    ],
    "saved_filters": FILTERS,
    "discount_offers": OFFERS,
}
