"""Tests for Fidas per-minute medians, which are computed without exploding fields into rows."""

import math
import random
from collections import defaultdict

from airledger.instruments import fidas
from airledger.session import configure
from tests.builders import at
from tests.watched_plans import find_plan_nodes

# Synthetic malformed key-value pairs.
ODD_PAIRS = [
    "",
    "stray",
    "=4",
    "7=",
    " 8 = 1e2 ",
    "9=1=2",
    "é=+.5",
    "9=NaN",
    "9=inf",
    "7=-1e999",
    "8=2d",
    "a b=1 2",
]
NUMBERS = ["0", "-0.0", "1.", "-2.5", "0.1", "007", "9" * 400]


def test_medians_match_exploded_values_across_arrow_batches(spark):
    session = spark.newSession()
    rng = random.Random(0)
    configure(session)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    valid_pairs = [f"{code}={number}" for code in (7, 8, 9, 10) for number in NUMBERS]
    rows = [(3, 0, at("10:00:00"), "1<sendVal stray>AA")]
    for seq in range(1, 600):
        pairs = rng.choices(
            rng.choice([valid_pairs, valid_pairs + ODD_PAIRS * 3]), k=rng.randrange(5)
        )
        time = at(f"10:{int(60 * rng.random() ** 3):02}:05")
        rows.append((rng.choice([1, 2]), seq, time, f"1<sendVal {';'.join(pairs)}>AA"))
    frames_df = session.createDataFrame(
        rows, "station_id bigint, seq bigint, dtm timestamp, frame_text string"
    )
    values = defaultdict(lambda: defaultdict(list))
    record_ids = defaultdict(set)
    for row in fidas.explode_field_values(frames_df).collect():
        values[row.station_id, row.dtm.replace(second=0)][row.code].append(row.val)
        record_ids[row.station_id, row.dtm.replace(second=0)].add(row.seq)

    def median(numbers: list[float]) -> str:
        ordered = sorted(
            numbers,
            key=lambda x: (1, 0, 0) if math.isnan(x) else (0, x, math.copysign(1, x)),
        )
        return repr(
            ordered[(len(ordered) - 1) // 2] / 2 + ordered[len(ordered) // 2] / 2
        )

    minutes_df = fidas.aggregate_by_minute(frames_df)
    actual = [
        (
            *row[:3],
            [
                (cell.code, repr(cell.val), count)
                for cell, count in zip(row.cells, row.counts, strict=True)
            ],
        )
        for row in minutes_df.collect()
    ]
    assert sorted(actual) == [
        (
            *key,
            len(record_ids[key]),
            [
                (code, median(group), len(group))
                for code, group in sorted(fields.items())
            ],
        )
        for key, fields in sorted(values.items())
    ]
    assert not find_plan_nodes(minutes_df, "Generate|Aggregate")
