from types import SimpleNamespace

import pytest

from fareguard.cli import build_parser, discover_jobs, main
from fareguard.workspace import new_temp_path, get_shared_dir


def test_report_job_applies_options_and_writes_result(
    spark, tiny_dir, tmp_path, capsys
):
    main(["amount_histogram", tiny_dir, "--bins", "7", "--output-dir", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 7
    assert "bin_low" in capsys.readouterr().out


def test_output_dir_is_passed_to_job_that_writes_its_own_files(
    spark, tiny_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    main(
        ["reprice_history", tiny_dir, "--supply", "1e9", "--output-dir", str(tmp_path)]
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "recommendations",
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/recommendations")
        .filter("recommended_price > 10")
        .isEmpty()
    )


def test_options_are_derived_from_job_signatures():
    parser = build_parser(discover_jobs())
    train_args = parser.parse_args(
        'train_card_model in --model-dir m --balance --settings {"seed":3}'.split()
    )
    assert (train_args.model_dir, train_args.balance) == ("m", True)
    assert (train_args.settings.seed, train_args.settings.max_depth) == (3, 5)
    assert parser.parse_args(
        ["supply_sensitivity", "in", "--supplies", "1", "2.5"]
    ).supplies == [1.0, 2.5]
    assert "stream_prices" in parser.format_help()


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_temp_path(spark)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
