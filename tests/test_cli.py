import pytest

from tests.support import (
    collect_as_dict,
    make_purchase,
    purchases,
    ranges,
    update,
    make_updates_df,
)
from tillwatch import cli
from tillwatch.commands import COMMANDS
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.tables import write_tables

TRAIN_ARGS = ["train", "--data", "in", "--models", "out"]


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_cli(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.main([command, *flags])

    return run_cli


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert "LOCATION" in capsys.readouterr().out


def test_parses_comma_separated_lists():
    parse_args = cli.build_parser().parse_args
    evaluate_args = parse_args(
        "evaluate --model=m --data=d --report=r --thresholds=0.2,0.9".split()
    )
    encode_args = parse_args(
        "encode --purchases=p --ip-ranges=i --output=o --set categories=a,b".split()
    )
    assert (evaluate_args.thresholds, encode_args.settings.categories) == (
        (0.2, 0.9),
        ("a", "b"),
    )


@pytest.mark.parametrize("setting", ["boosted.leaves=7", "boosted=7", "folds=many"])
def test_rejects_invalid_setting(setting):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*TRAIN_ARGS, "--set", setting])


def test_missing_input_logs_error_and_returns_nonzero_exit_code(main, tmp_path, caplog):
    assert main("compare-models", scores=tmp_path / "absent", report=tmp_path) == 1
    assert "there is no table at" in caplog.text


def test_explore_writes_all_report_tables(main, small, tmp_path):
    inputs = dict(zip(("purchases", "ip_ranges"), small.shop_inputs()))
    assert main("explore", report=tmp_path, **inputs) == 0
    assert {path.parent.name for path in tmp_path.glob("*/_SUCCESS")} >= {
        "shapes",
        "columns",
        "purchases_preview",
        "ip_ranges_preview",
        "class_distribution",
        "histograms",
        "commonest_categories",
        "overview",
    }


def test_merge_updates_command(spark, main, tmp_path):
    inputs = {
        "purchases": purchases(spark, make_purchase(1)),
        "updates": make_updates_df(spark, update(1, 1, txn_id=1, ip_address=20.0)),
        "ip_ranges": ranges(spark),
    }
    write_tables(inputs, tmp_path)
    assert (
        main("merge-updates", **{name: tmp_path / name for name in [*inputs, "table"]})
        == 0
    )
    merged_df = KeyedTable(spark, tmp_path / "table", ["txn_id"]).read()
    assert collect_as_dict(merged_df, "txn_id", "country") == {1: "Borland"}
