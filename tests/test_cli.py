"""End-to-end CLI tests, from CSV input to stored forecasts."""

from casecast.cli import main
from casecast.plans.catalog import ANALYSES
from casecast.sources.store import load_table
from tests.builders import PATHS


def write_log(path, cases):
    lines = ["traceId,activity,start,end,sales channel,amount"]
    for trace_id, (channel, activities) in enumerate(cases):
        for hour, activity in enumerate(activities):
            timestamp = f"2025-01-01 {hour:02}:00:00"
            lines.append(
                f"{trace_id},{activity},{timestamp},{timestamp},{channel},{trace_id}.5"
            )
    path.write_text("\n".join(lines))
    return str(path)


def test_model_trained_on_custom_csv_layout_scores_running_cases(spark, tmp_path):
    channels = ["web", "phone", "shop"]
    finished_csv = write_log(
        tmp_path / "finished.csv", [(name, PATHS[name]) for name in channels * 40]
    )
    running_csv = write_log(
        tmp_path / "running.csv", [(name, ["Open"]) for name in channels]
    )
    train_dir = str(tmp_path / "trained")
    score_dir = str(tmp_path / "scored")

    assert main(["train-suffix", "--csv", finished_csv, "--out", train_dir]) == 0
    assert (
        main(
            [
                "score",
                "--csv",
                running_csv,
                "--model",
                f"{train_dir}/model",
                "--out",
                score_dir,
            ]
        )
        == 0
    )
    forecasts = (
        load_table(spark, f"{score_dir}/forecasts").orderBy("trace_id").collect()
    )
    assert [row.predicted_sequence for row in forecasts] == [
        PATHS[name][1:] for name in channels
    ]


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    (tmp_path / "log.csv").write_text("case,step\n1,Open\n")
    assert (
        main(
            [
                "ingest",
                "--csv",
                str(tmp_path / "log.csv"),
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "the CSV header lacks traceId" in capsys.readouterr().err


def test_list_prints_every_analysis_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(ANALYSES)
    assert all(line.endswith(".") for line in lines)
