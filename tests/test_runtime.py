from unittest.mock import Mock

import pytest

from haulcast import runtime
from haulcast.__main__ import main
from haulcast.sources.versions import read_published
from tests.support import data_dir


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.resolve_output_dir(spark).startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path
        for path in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_shared_dir_falls_back_to_local_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.resolve_shared_dir(mock_session_without_checkpoint_dir("yarn"))
    local_session = mock_session_without_checkpoint_dir("local[2]")
    shared_dir = runtime.resolve_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert runtime.collect_bounded(spark.range(3), 3, "ids").num_rows == 3
    with pytest.raises(ValueError, match="more than 3 ids"):
        runtime.collect_bounded(spark.range(4), 3, "ids")


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "planning")
    results = runtime.map_concurrently(
        spark, lambda n: (spark.range(n).count(), sc.getLocalProperty("owner")), [3, 1]
    )
    assert results == [(3, "planning"), (1, "planning")]


def test_map_concurrently_skips_pending_actions_after_failure(spark):
    started = []

    def fail_first(number):
        started.append(number)
        return spark.range(1).count() / number

    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(spark, fail_first, range(200), at_once=1)
    assert len(started) < 200


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("haulcast.__main__.build_session", lambda: spark)
    main([])
    assert "clean_routes " in capsys.readouterr().out
    main(["first_rows", "--data", data_dir("sf0.001"), "--output", str(tmp_path)])
    assert read_published(spark, f"{tmp_path}/results/first_rows").count() == 5
    for argv in (
        ["unknown"],
        ["first_rows"],
        ["first_rows", "--data", "tables", "--model", "saved"],
    ):
        with pytest.raises(SystemExit):
            main(argv)
