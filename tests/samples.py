"""Synthetic CSV files and access logs that cover edge cases."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from holdfast.plans.access import QuotaPolicy
from holdfast.schema import FEED_COLUMNS
from tests import brute_force

CATALOG_HEADER = ",".join(FEED_COLUMNS["catalog"])


def generate_random_csv(seed: int, line_terminator: str) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    fragments = ["a", "é", " ", ",", '"', "\n", "\r\n", "\n\n", "\\", "NULL", "#"]
    for _ in range(400):
        n_fields = rng.choice([0, 3, 6, 6, 8])
        fields = [
            "".join(rng.choices(fragments, k=rng.randint(0, 4)))
            for _ in range(n_fields)
        ]
        csv.writer(buffer, lineterminator=line_terminator).writerow(fields)
    return f"\N{BOM}{CATALOG_HEADER}{line_terminator}{buffer.getvalue()}"


SAMPLE_FILES = [
    {"file_name": name, "feed": "catalog", "content": content}
    for name, content in {
        "unix.csv": generate_random_csv(1, "\n"),
        "windows [1] 50%+.csv": generate_random_csv(2, "\r\n"),
        "long field.csv": f'{CATALOG_HEADER}\nPro,"{"line\n" * 2000}",1\nStarter,""',
        "quoted header.csv": CATALOG_HEADER.replace("plan", '"plan"') + "\n\n \nPro",
        "header only.csv": CATALOG_HEADER,
        "empty.csv": "",
        "late header.csv": f"\n{CATALOG_HEADER}\nPro",
        "padded.csv": f"{CATALOG_HEADER} \nPro",
        "longer.csv": f"{CATALOG_HEADER},\nPro",
    }.items()
] + [
    {"file_name": "stray.csv", "feed": "invoices", "content": f"{CATALOG_HEADER}\nPro"}
]


def get_expected_bronze_rows(files, feed):
    return [
        row
        for file in files
        if file["feed"] == feed
        for row in brute_force.bronze_rows(file) or []
    ]


def write_files(folder: Path, files) -> str:
    for file in files:
        (folder / file["feed"]).mkdir(parents=True, exist_ok=True)
        (folder / file["feed"] / file["file_name"]).write_bytes(
            file["content"].encode()
        )
    return str(folder)


STRICT_QUOTA_POLICY = QuotaPolicy(default_limit=3, predict_limit=7)


def generate_call_log(seed: int, n_calls: int) -> list[dict]:
    """Generate API calls with bursts, tied timestamps, exact one-minute gaps and duplicates.

    The log starts just before daylight saving time begins in the session time zone.
    """
    rng = random.Random(seed)
    called_at = datetime(2025, 3, 9, 1, 55)
    calls = []
    for call_id in rng.sample(range(10 * n_calls), n_calls):
        called_at += timedelta(
            seconds=rng.choices(
                [0, 0.000001, 0.5, 2, 10, 60, 200], [20, 3, 25, 25, 15, 1, 1]
            )[0]
        )
        [caller] = rng.choices(["hot", None, "unknown", "rare"], [16, 2, 2, 1])
        endpoint = rng.choice(["/predict-clv", "/Predict"])
        logged_at = called_at + timedelta(
            seconds=rng.choices([0, 45, 600, 600.001, 5000], [30, 10, 2, 1, 1])[0]
        )
        call = {
            "call_id": call_id,
            "caller": caller,
            "endpoint": endpoint,
            "called_at": called_at,
            "logged_at": logged_at,
        }
        calls += [call] * rng.choices([1, 2], [9, 1])[0]
    return calls
