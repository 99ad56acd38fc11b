"""Tests for the command-line interface."""

import pytest

from reelfactor.cli import build_parser, main
from reelfactor.jobs import STREAM_JOBS, batch_jobs
from reelfactor.sources.store import Store


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for job in (*batch_jobs(), *STREAM_JOBS):
        with pytest.raises(SystemExit):
            parser.parse_args([job, "--help"])
        assert "--store" in capsys.readouterr().out


def test_stream_job_reads_inbox_and_writes_result(spark, site, store_dir, tmp_path):
    inbox = tmp_path / "inbox"
    result_path = str(tmp_path / "result")
    inbox.mkdir()
    (inbox / "one.json").write_text(
        '{"example_id": 1, "label": 4, "pos": [2], "val": [1]}'
    )
    path_args = [
        "--data",
        site.folder,
        "--store",
        store_dir,
        "--inbox",
        str(inbox),
        "--result",
        result_path,
    ]
    main(["stream_drain_pending", *path_args, "--format", "json"])
    assert spark.read.parquet(result_path).collect() == [(1, 0, True, 4.0, [2], [1.0])]


def test_stream_job_polls_until_interrupted(
    spark, site, store_dir, tmp_path, monkeypatch
):
    inbox, sleep_calls = tmp_path / "inbox", []
    inbox.mkdir()

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) == 3:
            raise KeyboardInterrupt
        (inbox / f"{len(sleep_calls)}.json").write_text(
            f'{{"example_id": {len(sleep_calls)}}}'
        )

    monkeypatch.setattr("reelfactor.cli.sleep", fake_sleep)
    path_args = ["--data", site.folder, "--store", store_dir, "--inbox", str(inbox)]
    with pytest.raises(KeyboardInterrupt):
        main(["stream_drain_pending", *path_args, "--format", "json", "--every", "60"])
    assert (sleep_calls, Store(spark, root=store_dir).version) == ([60, 60, 60], 2)
