"""Test that the per-row cost of sorting sales stays constant as data volume grows."""

import json
import re
from bisect import bisect_right

import pytest
from shelfcast.operators.slices import Slices


class StopAfterWrite(Exception):
    """Raised to stop a job after it writes the table under test."""


def test_search_over_thousands_of_slices_stays_within_jit_limit(spark, capsys):
    df = spark.range(5_000).selectExpr(
        "nullif(id DIV 900, -1) AS item",
        "nullif(id DIV 7, -1) AS day",
        "nullif(id, -1) AS id",
    )
    boundary_ids = range(1, 5_000, 2)
    boundaries = tuple(
        json.dumps({"item": n // 900, "day": n // 7, "id": n}) for n in boundary_ids
    )
    tagged_df = Slices(df.schema, boundaries).tag(df, "slice")
    tagged_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM only JIT-compiles methods up to 8,000 bytes; leave headroom for a wide table scan.
    assert max(map(int, method_sizes)) < 4_000
    assert all(
        row.slice == bisect_right(boundary_ids, row.id) for row in tagged_df.collect()
    )
