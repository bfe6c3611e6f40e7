"""Analytics checked against brute force, stated error bounds and held-out structure."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators import rfm
from tillroll.plans import on_folder


def test_approx_quartiles_within_rank_error(spark, folder_small):
    metrics = rfm.rfm_metrics(on_folder.cleaned_lines(spark, folder_small))
    values = {m: sorted(r[m] for r in metrics.collect() if r[m] is not None) for m in rfm.METRICS}
    for row in rfm.rfm_quartiles(metrics, exact=False).collect():
        column = values[row["metric"]]
        n = len(column)
        below = sum(1 for v in column if v < row["cut"])
        at_most = sum(1 for v in column if v <= row["cut"])
        target = row["q"] * n
        assert row["cut"] in column
        assert below + 1 - 0.01 * n <= target <= at_most + 0.01 * n




def test_exact_quartiles_do_not_depend_on_exchange_reuse(spark):
    values = spark.range(400_000).selectExpr("cast((id * 7919) % 400000 - 1000 as double) / 4 as v")
    want = {0.25: (99_999 - 1000) / 4, 0.5: (199_999 - 1000) / 4, 0.75: (299_999 - 1000) / 4}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        assert {r["q"]: r["cut"] for r in exact_quantiles(values, ["v"], [0.25, 0.5, 0.75]).collect()} == want
    spark.conf.unset("spark.sql.exchange.reuse")
