"""Generators for small test tables of edge cases. All payments, reports and models are synthetic.

Keys are skewed: one customer and one terminal each account for a third of the rows. Timestamps
include ties and exact window boundaries, and every column that can hold null or out-of-range
values contains some.
"""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillguard.plans.data_folder import TABLES, table_path
from tillguard.schema import FEATURES

# Ten weeks later, this local time falls in a daylight saving gap in the test session's time zone.
START = datetime(2023, 12, 31, 2, 30)


def write_parquet(
    path: Path | str, rows: Iterable[Sequence], schema: StructType
) -> str:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def read_rows(data_dir: str, table_name: str) -> list[Row]:
    table = pq.read_table(
        table_path(data_dir, table_name), columns=TABLES[table_name].names
    )
    return [Row(**row) for row in table.to_pylist()]


def write_dirty_dataset(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    history = [
        (
            tx_id,
            *payment,
            (payment[0] + timedelta(days=rng.choice([0, 0, 0, 1, 60]))).date(),
        )
        for tx_id in rng.sample(range(-50, 5_000), 900)
        for payment in [_random_payment(rng)]
    ]
    history += [(10_000 + i, *history[0][1:]) for i in range(60)]
    tables = {
        "tx_history": history,
        "tx_feed": _with_duplicates(
            rng, [_random_delivery(rng, i, history) for i in range(240)]
        ),
        "scoring_requests": _with_duplicates(
            rng, [_random_request(rng, i) for i in range(300)]
        ),
        "request_lines": [(i, _random_request_line(rng)) for i in range(120)],
        "fraud_reports": _with_duplicates(
            rng, [_random_report(rng, i, history) for i in range(400)]
        ),
        "score_log": _with_duplicates(
            rng, [row for i in range(400) for row in _random_scores(rng, i)]
        ),
        "model_trees": [
            (tree_id, version, tree_id // 2, *random_tree(rng, num_leaves).values())
            for tree_id, (version, num_leaves) in enumerate(
                [(3, 9), (7, 70), (3, 1), (7, 12), (7, 33)]
            )
        ],
    }
    for name, rows in tables.items():
        write_parquet(
            table_path(str(data_dir), name), rng.sample(rows, len(rows)), TABLES[name]
        )
    return str(data_dir)


def random_time(rng: Random) -> datetime:
    day_offset = rng.choice([rng.randrange(150), 7 * rng.randrange(22), 98])
    jitter_micros = rng.choice([0, 0, 0, 1, -1, rng.randrange(86_400_000_000)])
    return START + timedelta(days=day_offset, microseconds=jitter_micros)


def random_amount(rng: Random) -> float | None:
    edge_case = rng.choice(
        [None, math.nan, math.inf, -math.inf, 0.0, -5.0, 220.0, 450_000.25]
    )
    return edge_case if rng.random() < 0.15 else rng.randrange(1_200) / 4


def random_tree(rng: Random, num_leaves: int) -> dict[str, list]:
    nodes = [[-1, 0.0, -1, -1, rng.uniform(-1, 1)]]
    for _ in range(num_leaves - 1):
        parent = rng.choice([node for node in nodes if node[0] == -1])
        threshold = rng.choice([0.0, 1.0, 3.0, -1.0, rng.uniform(0, 300)])
        parent[:4] = rng.randrange(len(FEATURES)), threshold, len(nodes), len(nodes) + 1
        nodes += [[-1, 0.0, -1, -1, rng.uniform(-1, 1)] for _ in range(2)]
    columns = ("split_slot", "threshold", "left_child", "right_child", "leaf_value")
    return dict(zip(columns, map(list, zip(*nodes, strict=True)), strict=True))


def _key(rng: Random, hot_key: int) -> int | None:
    rare_key = rng.choice([None, None, 0, 2**53 + 1, rng.randrange(400)])
    return rng.choice([hot_key, hot_key, rare_key, *rng.sample(range(1, 30), 3)])


def _random_payment(rng: Random) -> tuple:
    label = rng.choice([0, 0, 0, 0, 0, 0, None, 1])
    return random_time(rng), _key(rng, 907), _key(rng, 431), random_amount(rng), label


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=20) + [rows[0]] * (len(rows) // 2)


def _random_time_string(rng: Random) -> str | None:
    ts = random_time(rng)
    invalid = [
        None,
        "",
        "2024-02-30 10:00:00",
        "0000-01-01 00:00:00",
        "2024-03-01 24:00:00",
    ]
    invalid += ["2024-03-01 10:00:60", "2024-03-01", f"{ts}Z", f"{ts}\n", f"\t{ts}"]
    valid = [str(ts), str(ts), ts.isoformat(), f" {ts}  "]
    edge_cases = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31T23:59:59.999999",
    ]
    return rng.choice([*valid, rng.choice(invalid + edge_cases)])


def _random_delivery(rng: Random, delivery_id: int, history: list[tuple]) -> tuple:
    tx_id = rng.choice(
        [history[1][0], rng.choice(history)[0], 20_000 + delivery_id // 2]
    )
    delivered_at = START + timedelta(days=160, hours=6 * rng.randrange(12))
    _, customer_id, terminal_id, amount, label = _random_payment(rng)
    return (
        delivery_id,
        delivered_at,
        None if delivery_id % 31 == 5 else tx_id,
        _random_time_string(rng),
        customer_id,
        terminal_id,
        amount,
        2 if delivery_id % 29 == 5 else label,
    )


def _random_id_string(rng: Random, prefix: str, hot_key: int) -> str | None:
    key = _key(rng, hot_key)
    malformed = ["", f"{prefix.lower()}{key}", f" {prefix}{key}", f"{prefix}0{key}"]
    malformed += [
        f"{prefix}{key}\n",
        f"Ｃ_{key}",
        f"\U0001d402_{key}",
        prefix + "9" * 1_200,
    ]
    if key is None:
        return None
    return rng.choice(malformed) if rng.random() < 0.15 else f"{prefix}{key}"


def _random_request(rng: Random, request_id: int) -> tuple:
    paid_at = random_time(rng) + timedelta(days=rng.choice([0, 0, 0, 140]))
    return (
        request_id,
        None if request_id % 23 == 5 else paid_at,
        random_amount(rng),
        _random_id_string(rng, "C_", 907),
        _random_id_string(rng, "T_", 431),
        paid_at + timedelta(days=rng.choice([0, 0, 0, 40]), seconds=2),
    )


def _random_request_line(rng: Random) -> str | None:
    fields = {
        "TX_DATETIME": _random_time_string(rng),
        "TX_AMOUNT": rng.choice([35.76, 12, 1e-7, None, 0.1, "12", True]),
        "CUSTOMER_ID": rng.choice(
            [_random_id_string(rng, "C_", 907), -907, "C_1", 9.5]
        ),
        "TERMINAL_ID": rng.choice(
            [_random_id_string(rng, "T_", 431), 431, "T_1", ["T_1"]]
        ),
    }
    body = json.dumps(dict(rng.sample(sorted(fields.items()), rng.choice([3, 4, 4]))))
    return rng.choice([body] * 8 + [None, body[:-3], f"[{body}]", body + body])


def _random_report(rng: Random, report_id: int, history: list[tuple]) -> tuple:
    tx_id, paid_at, *_ = rng.choice([history[2], *rng.sample(history[:200], 2)])
    delay = timedelta(days=rng.choice([-1, 0, 1, 7, 28, 35, rng.randrange(60)]))
    reported_tx_id = rng.choice([tx_id] * 12 + [None, 77_777])
    return report_id, reported_tx_id, paid_at + delay, rng.choice([1, 1, 1, 0, 0, None])


def _random_scores(rng: Random, tx_id: int) -> list[tuple]:
    payment = _random_payment(rng)
    logged_on = (payment[0] + timedelta(days=rng.choice([0, 0, 10]))).date()
    models = ["live", *rng.sample(["Live", "shadow", "éssai"], rng.randrange(3))]
    models += {0: ["only legitimate"], 1: ["only frauds"], None: []}[payment[-1]]
    edge_cases = [None, math.nan, -1.0, 1.5, 0.0, 0.5, 1.0]
    candidate_scores = [
        rng.random(),
        rng.randrange(101) / 100,
        0.3,
        rng.choice(edge_cases),
    ]
    return [
        (tx_id, name, *payment, rng.choice(candidate_scores), logged_on)
        for name in models
    ]
