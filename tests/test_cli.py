"""The command line runs queries and layer jobs."""

from __future__ import annotations

from lakemart.__main__ import main


def test_query_and_empty_lake(spark, sf0001, tmp_path, capsys):
    assert main(["query", "order_count", "--tables", sf0001]) == 0
    assert "order_count" in capsys.readouterr().out
    assert main(["raw-to-bronze", "--lake", str(tmp_path / "lake")]) == 0
    out = capsys.readouterr().out
    assert out.count("skipped") == 3


def test_landing_then_bronze(spark, sf0001, tmp_path, capsys):
    lake = str(tmp_path / "lake")
    assert main(["land-orders", "--tables", sf0001, "--lake", lake]) == 0
    assert main(["land-users", "--tables", sf0001, "--lake", lake]) == 0
    assert main(["raw-to-bronze", "--lake", lake]) == 0
    out = capsys.readouterr().out
    assert "order_events|written|900" in out.replace(" ", "")
