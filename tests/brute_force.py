"""Slow, plain definitions of what the Spark jobs compute, to compare them with."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from itertools import combinations

import numpy as np

from holdfast.schema import FEED_COLUMNS


def bronze_rows(file: dict) -> list[dict] | None:
    """The bronze rows of a delivered file; None if it is refused."""
    header, *records = list(
        csv.reader(io.StringIO(file["content"].removeprefix("\N{BOM}"), newline=""))
    ) or [[]]
    if tuple(header) != FEED_COLUMNS.get(file["feed"]):
        return None
    return [
        {"source_file": file["file_name"], "source_line": line}
        | dict.fromkeys(header)
        | {name: value or None for name, value in zip(header, record)}
        for line, record in enumerate(filter(None, records), start=2)
    ]


def compute_quantile_edges(values, parts: int) -> list[float]:
    ordered, edges = sorted(values), set()
    for k in range(parts + 1):
        index, rest = divmod((len(ordered) - 1) * k, parts)
        edges.add(
            ordered[index]
            + (ordered[index + bool(rest)] - ordered[index]) * rest / parts
        )
    return sorted(edges)


def ks(baseline, current) -> float:
    points = np.union1d(baseline, current)
    ours, theirs = (
        np.searchsorted(np.sort(side), points, side="right") / len(side)
        for side in (baseline, current)
    )
    return float(np.abs(ours - theirs).max())


def p_value(statistic: float, n: int, m: int) -> float:
    if statistic == 0:
        return 1.0
    x = statistic * math.sqrt(n * m / (n + m))
    k = np.arange(1, 10 + 5 / x)
    tail = 2 * math.fsum((-1.0) ** (k - 1) * np.exp(-2 * (k * x) ** 2))
    return tail if tail >= 1e-12 else 0.0


def compute_psi(baseline, current) -> dict:
    cuts = np.union1d(baseline, current)[:-1]
    if len(cuts) >= 12:
        edges = compute_quantile_edges(
            baseline, max(2, min(10, min(len(baseline), len(current)) // 5))
        )
        cuts = edges if len(edges) == 1 else edges[1:-1]
    r, c = (
        np.maximum(
            np.bincount(np.searchsorted(cuts, side), minlength=len(cuts) + 1)
            / len(side),
            1e-6,
        )
        for side in (baseline, current)
    )
    psi = float(((c - r) * np.log(c / r)).sum())
    return {
        "bins": len(r),
        "psi": psi,
        "verdict": "stable" if psi < 0.1 else "moderee" if psi < 0.25 else "importante",
    }


def column(rows, name: str) -> list[float]:
    """The usable values of one column."""
    return [
        float(row[name])
        for row in rows
        if row.get(name) is not None and math.isfinite(row[name])
    ]


def drift_report(baseline_rows, current_rows, names) -> list[dict]:
    report = []
    for name in names:
        baseline = column(baseline_rows, name)
        current = column(current_rows, name)
        if baseline and current:
            statistic = ks(baseline, current)
            index = compute_psi(baseline, current)
            chance = p_value(statistic, len(baseline), len(current))
            sizes = {
                "column_name": name,
                "n_reference": len(baseline),
                "n_current": len(current),
            }
            test = {"ks": statistic, "p_value": chance, "significant": chance < 0.05}
            report.append(
                sizes | test | {"psi": index["psi"], "verdict": index["verdict"]}
            )
    report.sort(key=lambda row: (-round(row["psi"], 9), row["column_name"]))
    return [row | {"rank": rank} for rank, row in enumerate(report, start=1)]


def select_train_extract(extracts, pick=max) -> list[dict]:
    final = [row for row in extracts if row["folder"] == "classification/final"]
    files = [row for row in final if row["file_name"].endswith("_train.csv")]
    day = pick(row["saved_on"] for row in files)
    name = min(row["file_name"] for row in files if row["saved_on"] == day)
    return [row for row in files if (row["saved_on"], row["file_name"]) == (day, name)]


def parse_json_object(body: str | None) -> dict:
    try:
        document = json.loads(body or "")
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def parse_json_number(value) -> float | None:
    is_plain_text = isinstance(value, str) and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", value
    )
    return float(value) if is_plain_text or isinstance(value, int | float) else None


def parse_numeric_record(record: dict) -> dict:
    return {name: parse_json_number(value) for name, value in record.items()}


def parse_posted_records(body: str | None) -> list[dict]:
    records = parse_json_object(body).get("data")
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return [parse_numeric_record(record) for record in records] if is_valid else []


def group_trees_by_model(saved_trees) -> dict[tuple[str, str], list]:
    found = defaultdict(list)
    for tree in saved_trees:
        found[tree["task"], tree["model"]].append(tree["nodes"])
    return dict(found)


def get_tree_features(trees) -> list[str]:
    return sorted({node["feature"] for nodes in trees for node in nodes} - {None})


def compute_expected_output(nodes, row: dict, known, at: int = 0) -> float:
    node = nodes[at]
    if node["feature"] is None:
        return node["leaf"]
    left = node["left_child"]
    right = node["right_child"]
    if node["feature"] in known:
        value = row[node["feature"]]
        goes_left = (
            node["missing_left"] if value is None else float(value) < node["threshold"]
        )
        return compute_expected_output(nodes, row, known, left if goes_left else right)
    weighted = sum(
        nodes[child]["cover"] * compute_expected_output(nodes, row, known, child)
        for child in (left, right)
    )
    return weighted / (nodes[left]["cover"] + nodes[right]["cover"])


def predict_raw(trees, row: dict) -> float:
    return sum(compute_expected_output(nodes, row, row) for nodes in trees)


def compute_shapley_values(trees, row: dict) -> dict[str, float]:
    """Every feature's average marginal effect over all subsets of the others, tree by tree."""
    values = dict.fromkeys(get_tree_features(trees), 0.0)
    for nodes in trees:
        players = get_tree_features([nodes])
        subsets = (
            frozenset(known)
            for size in range(len(players) + 1)
            for known in combinations(players, size)
        )
        worth = {known: compute_expected_output(nodes, row, known) for known in subsets}
        for known in worth:
            for player in set(players) - known:
                orders = len(players) * math.comb(len(players) - 1, len(known))
                values[player] += (worth[known | {player}] - worth[known]) / orders
    return values


def score_request(request: dict, saved: dict) -> dict:
    task = request["endpoint"].removeprefix("/predict-")
    document = parse_json_object(request["body"])
    result = {"request_id": request["request_id"], "endpoint": request["endpoint"]}
    result |= dict.fromkeys(
        ["missing", "probability", "threshold", "alert", "lifetime_value_eur"]
    )
    if not isinstance(document.get("model"), str) or not isinstance(
        data := document.get("data"), dict
    ):
        return result | {"status": "bad_request"}
    if not (trees := saved.get((task, document["model"]))):
        return result | {"status": "unknown_model"}
    if missing := [name for name in get_tree_features(trees) if name not in data]:
        return result | {"status": "missing_features", "missing": ",".join(missing)}
    if any(
        data[name] is not None and parse_json_number(data[name]) is None
        for name in get_tree_features(trees)
    ):
        return result | {"status": "not_numeric"}
    total = predict_raw(trees, parse_numeric_record(data))
    if task == "clv":
        return result | {"status": "ok", "lifetime_value_eur": round(total, 2)}
    risk = 1 / (1 + math.exp(-total))
    return result | {
        "status": "ok",
        "probability": round(risk, 2),
        "threshold": 0.4,
        "alert": risk >= 0.4,
    }


def compute_quota_decisions(
    calls, default_limit: int = 60, predict_limit: int = 400
) -> list[dict]:
    windows, decisions = defaultdict(list), []
    distinct = {call["call_id"]: call for call in calls}.values()
    for call in sorted(distinct, key=lambda call: (call["called_at"], call["call_id"])):
        predicts = call["endpoint"].startswith("/predict")
        budget, limit = (
            ("predict", predict_limit) if predicts else ("default", default_limit)
        )
        caller, now = "unknown" if call["caller"] is None else call["caller"], call[
            "called_at"
        ]
        window = windows[caller, budget]
        window[:] = [then for then in window if (now - then).total_seconds() < 60]
        if len(window) < limit:
            window.append(now)
            verdict = {
                "accepted": True,
                "remaining": limit - len(window),
                "retry_after_s": None,
            }
        else:
            wait = max(1, round(60 - (now - window[0]).total_seconds()))
            verdict = {"accepted": False, "remaining": None, "retry_after_s": wait}
        decisions.append(
            {"call_id": call["call_id"], "caller": caller, "budget": budget} | verdict
        )
    return decisions


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )
