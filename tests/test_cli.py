"""End-to-end CLI tests, from ingesting a feed to listing deals."""

import pytest

from pricetrail.cli import COMMANDS, main, named_queries
from pricetrail.sources.tables import LISTINGS


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("pricetrail.cli.build_session", lambda master: spark)

    def run_command(*arguments, status=0):
        assert main(list(map(str, arguments))) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.mark.exhaustive
def test_ingest_train_and_query(run, small_folder, tmp_path):
    feed = LISTINGS.path_in(small_folder)
    store = tmp_path / "store"
    model = tmp_path / "model"
    assert "version 2" in run("ingest", feed, store, "--start-from", small_folder)
    assert "train one first" in run("deals", store, model, status=1)
    assert "holdout error" in run(
        "train", store, model, "--n-trees", 3, "--max-depth", 4
    )
    assert (
        run("deals", store, model, "--as-of", "2026-02-10", "--limit", 2).count(
            "https://"
        )
        == 2
    )
    assert run("search", store, 60000, "--brand", "palit").lower().count("palit") >= 3
    assert "digits only" in run("search", store, "60 000", status=1)
    assert "not a store" in run("stats", model / "nothing", status=1)


def test_save_writes_all_rows_of_named_query(spark, run, small_folder, tmp_path):
    run("--save", tmp_path / "drops", "query", "price_drops", small_folder)
    expected = named_queries()["price_drops"](spark, small_folder).count()
    assert spark.read.parquet(str(tmp_path / "drops")).count() == expected > 20


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"pricetrail {command}" in capsys.readouterr().out
