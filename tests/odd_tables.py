"""Generators for small synthetic source tables with deliberately dirty data.

Values are sampled from short lists to produce duplicate and colliding keys. Any nullable column may
contain nulls, and one hot tracking ID accounts for a third of the rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from lanegauge.columns import FILE_HEADER, MEASURES
from tests.support import Record

HOT_ID = "T1"

IDS = [f"T{i}" for i in range(2, 130)] + ["T", "T1-", "t1", "T1 ", "", None, None]
SELLERS = ["QZA"] * 8 + [
    "qza",
    "QW/2",
    "NA",
    "OWN",
    "own",
    "LOCKER",
    "../up",
    " Ö ",
    "",
    None,
]
CITIES = ["METRO"] * 5 + [
    "Port A",
    "port a ",
    'The "B"',
    "C, Upper",
    "D\nE",
    "😀",
    "N/A",
    "",
    None,
]
PAYMENTS = [
    "cod",
    "cod",
    "prepaid",
    "Prepaid",
    " prepaid",
    "COD\t",
    "pos",
    "n/a",
    "",
    None,
]
VALID_DATE_KEYS = [
    20231231,
    20240110,
    20240111,
    20240119,
    20240120,
    20240131,
    20240201,
    20240208,
]
INVALID_DATE_KEYS = [20240132, 20240230, 19700101, 2024011, 0, -1, None, None]
DATE_KEYS = 2 * VALID_DATE_KEYS + [20240209, 20240211] + INVALID_DATE_KEYS
STATUSES = [
    "delivered",
    "Delivered",
    "DELIVERY_UPDATE",
    "delivered ",
    "returning",
    "deleted",
    None,
]
BUCKETS = [
    "not_due",
    "delivered_on_time",
    "rto_on_time",
    "Ofd_On_Time",
    "late_pickup",
    "late",
    None,
]
REASONS = [
    "reschedule",
    "Reschedule",
    "not_home",
    "REFUSED",
    "no_cash ",
    "a note",
    None,
    None,
]
DIRTY_NUMBERS = [
    "12.0",
    "3.5",
    "-2",
    "1e1",
    " 7\xa0",
    "+4",
    ".25",
    "5.",
    "1,204",
    "12d",
    "0x1F",
]
INVALID_NUMBERS = [
    "inf",
    "1e999",
    "NaN",
    "#N/A",
    " NA",
    "-",
    ".",
    "\x015",
    "٣",
    "",
    None,
]
DIRTY_DATES = [
    " 20240105\t",
    "20231399",
    "2024-01-05",
    "2024015",
    "END OF FILE",
    "NA",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    rng = Random(seed)

    def add_duplicates(records: list[Record]) -> list[Record]:
        return records + rng.sample(records, len(records) // 10)

    return {
        "geo": add_duplicates([_random_geo_row(rng) for _ in range(14)]),
        "shipments": add_duplicates([_random_shipment(rng) for _ in range(400)]),
        "tasks": add_duplicates([_random_task(rng) for _ in range(900)]),
        "shipment_updates": add_duplicates(
            [_random_update(rng, i) for i in range(150)]
        ),
        "metric_rows": add_duplicates([_random_metric_row(rng) for _ in range(900)]),
        "uploads": [_random_upload(rng, i) for i in range(40)],
        "drill_requests": [_random_request(rng, i) for i in range(80)],
    }


def _random_tracking_id(rng: Random) -> str | None:
    return HOT_ID if rng.random() < 1 / 3 else rng.choice(IDS)


def _random_timestamp(rng: Random) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return datetime(2024, 2, 8, 8) + timedelta(hours=12 * rng.randrange(9)) + jitter


def _random_geo_row(rng: Random) -> Record:
    return {
        "geo_key": rng.choice([*range(1, 12), None]),
        "pincode": rng.choice(["010001", "020002", "0", None]),
        "city": rng.choice(["ALVORIK", "alvorik", "ELTHORA ", "ELSEWHERE", None]),
        "city_combined": rng.choice(CITIES),
    }


def _random_shipment(rng: Random) -> Record:
    promised_ts = datetime.strptime(
        str(rng.choice([*VALID_DATE_KEYS, 20240209])), "%Y%m%d"
    )
    day_end_offset = timedelta(days=1, microseconds=-1)
    return {
        "tracking_id": _random_tracking_id(rng),
        "dest_geo_key": rng.choice([*range(1, 10), -1, None]),
        "seller_type": rng.choice(SELLERS),
        "payment_type": rng.choice(PAYMENTS),
        "shipment_type": rng.choice(
            ["forward", "Forward", "FORWARD", "RVP", "rvp ", None]
        ),
        "current_status": rng.choice(STATUSES),
        "created_date_key": rng.choice(DATE_KEYS),
        "origin_date_key": rng.choice(DATE_KEYS),
        "hub_date_key": rng.choice(DATE_KEYS),
        "first_ofd_date_key": rng.choice(DATE_KEYS + [None] * 15),
        "promised_date_key": rng.choice(DATE_KEYS),
        "promised_ts": rng.choice(
            [promised_ts, promised_ts, promised_ts + day_end_offset, None]
        ),
        "rto_date_key": rng.choice(DATE_KEYS + [None] * 15),
        "first_undelivery_status": rng.choice(["not_home", "", None, None, None, None]),
        "last_undelivery_status": rng.choice(["refused", None, None, None, None]),
        "breach_bucket": rng.choice(BUCKETS),
    }


def _random_task(rng: Random) -> Record:
    return {
        "tracking_id": _random_tracking_id(rng),
        "tasklist_id": rng.choice(
            [3, 3, 13, 23, 23, 123, 113, -3, *range(30, 40), None]
        ),
        "task_date_key": rng.choice(DATE_KEYS + [20240120] * 10),
        "seller_type": rng.choice(SELLERS),
        "payment_type": rng.choice(PAYMENTS),
        "tasklist_type": rng.choice(
            ["Runsheet"] * 5 + ["RUNSHEET", "Pickupsheet", None]
        ),
        "attempt_type": rng.choice(
            ["Customer"] * 5 + ["customer", "Customer ", "Hub", None]
        ),
        "actioned_flag": rng.choice([0, 0, 0, 1, 1, 2, None]),
        "attempt_no": rng.choice([1, 1, 2, 0, 99, None]),
        "undelivered_status": rng.choice(REASONS),
        "facility_type": rng.choice(["Small"] * 6 + ["LARGE", "large ", None]),
        "loaded_at": rng.choice([_random_timestamp(rng)] * 5 + [None]),
    }


def _random_update(rng: Random, update_id: int) -> Record:
    return {
        "update_id": update_id,
        "change_type": rng.choice(["upsert"] * 4 + ["delete", "DELETE"]),
        "changed_at": _random_timestamp(rng),
        "arrived_at": _random_timestamp(rng),
        **_random_shipment(rng),
    }


def _random_metric_row(rng: Random) -> Record:
    def generate_measure(name: str) -> str | None:
        if rng.random() < 0.1:
            return rng.choice(DIRTY_NUMBERS + INVALID_NUMBERS)
        return str(rng.randrange(12 if name.endswith("_num") else 60))

    day = date(2023, 12, 10) + timedelta(rng.randrange(52))
    return {
        "reporting_date": (
            rng.choice(DIRTY_DATES) if rng.random() < 0.1 else f"{day:%Y%m%d}"
        ),
        "destination_city": rng.choice(CITIES),
        "seller_type": rng.choice(SELLERS),
        "payment_type": rng.choice(PAYMENTS),
        **{name: generate_measure(name) for name in MEASURES},
    }


def _random_upload(rng: Random, upload_id: int) -> Record:
    columns = [
        *FILE_HEADER,
        *rng.sample(["note", "PHin", " pad", "Zone"], rng.randrange(3)),
    ]
    rng.shuffle(columns)
    if rng.random() < 0.15:
        columns[0] = columns[0].swapcase()

    def format_field(text: str | None) -> str:
        text = text or ""
        needs_quotes = "," in text or "\n" in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = [
        _random_metric_row(rng)
        for _ in range(130 if upload_id == 3 else rng.randrange(12))
    ]
    lines = [",".join(map(format_field, columns))]
    lines += [
        ",".join(format_field(record.get(name.lower(), "x")) for name in columns)
        for record in records
    ]
    lines += rng.choice(
        [[], [], [], [""], ["", "END OF FILE", ""], ['""'], [",,"], ["," * 30]]
    )
    prefix = rng.choice(["", "", "\N{BYTE ORDER MARK}", "\n"])
    text = prefix + rng.choice(["\n", "\r\n"]).join(lines)
    return {
        "upload_id": upload_id,
        "received_at": _random_timestamp(rng),
        "csv_text": rng.choice(
            [text] * 12 + [text[: len(text) // 2], text + '\n"cut', ""]
        ),
    }


def _random_request(rng: Random, request_id: int) -> Record:
    bounds = [
        date(2023, 12, 1) + timedelta(days)
        for days in (-900, 9, 20, 30, 31, 45, 59, 70, 800)
    ]
    return {
        "request_id": request_id,
        "seller_type": rng.choice(SELLERS),
        "destination_city": rng.choice(CITIES + [None] * 8),
        "from_date": rng.choice([*bounds, None]),
        "to_date": rng.choice([*bounds, None]),
    }
