"""The command line runs a job by name and prints or writes its result."""

from __future__ import annotations

import uuid

from trendlake.__main__ import main


def test_cli_prints_a_job(spark, root_small, capsys):
    main(["silver_total_rows", root_small, "--show", "5"])
    out = capsys.readouterr().out
    assert "total_rows" in out


def test_cli_writes_a_job(spark, root_small, scratch):
    out = f"{scratch}/cli-{uuid.uuid4().hex}"
    main(["regions_by_views", root_small, "--out", out])
    from trendlake.sources import unified_silver

    back = spark.read.parquet(out)
    assert back.count() == unified_silver(spark, root_small).select("region").distinct().count()
    assert sorted(r.rank_no for r in back.collect()) == list(range(1, back.count() + 1))
