"""End-to-end CLI tests, from CSV files on disk to dashboard pages."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketlake import cli
from marketlake.plans import silver
from marketlake.plans.lake import Lake
from tests.support import rows

# Synthetic archive files.
STOCK_CSV = "Date,Open,High,Low,Close,Volume,OpenInt\n" + "".join(
    f"2025-06-0{day},1,9,1,{day * day},100,0\n" for day in range(1, 7)
)
COIN_CSV = (
    ",begins_at,open_price,close_price,high_price,low_price,symbol,articles\n"
    + "".join(
        f"{day},2025-06-0{day},1,{9 - day},9,1,SUNUSD,['Sun {verb}']\n"
        for day, verb in enumerate(
            ["soars", "dips", "crashes", "gains", "waits", "falls"], start=1
        )
    )
)


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    home = tmp_path_factory.mktemp("home")
    files = {
        "Stocks/acme.us.txt": STOCK_CSV,
        "Stocks/other.us.txt": STOCK_CSV,
        "coins/SUN.csv": COIN_CSV,
    }
    for name, text in {**files, "wanted.txt": "acme\n"}.items():
        (home / name).parent.mkdir(exist_ok=True)
        (home / name).write_text(text)
    return home


@pytest.fixture(scope="module")
def command(spark, home):
    """Build a lake layer by layer and yield a function that runs CLI commands against it."""

    def run_cli(*args):
        return cli.main([*map(str, args), "--lake", str(home / "lake")])

    input_args = ["--stocks-folder", home / "Stocks", "--crypto-folder", home / "coins"]
    input_args += ["--tickers-file", home / "wanted.txt", "--date", "2025-06-30"]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda **_: spark)
        for layer in ("bronze", "silver", "gold"):
            assert run_cli("run", "--layer", layer, *input_args) == 0
        yield run_cli


@pytest.fixture
def tables(command, tmp_path):
    def run_and_read_output(*args):
        assert command(*args, "--output", tmp_path) == 0
        return {
            folder.name: pq.read_table(folder).to_pylist()
            for folder in tmp_path.iterdir()
        }

    return run_and_read_output


def test_market_page(tables):
    page = tables("market", "--search", "su")
    assert {row["ticker"]: row["asset_kind"] for row in page["symbols"]} == {
        "ACME": "Stock",
        "SUN": "Crypto",
    }
    assert [row["ticker"] for row in page["matches"]] == ["SUN"]


def test_symbol_page(tables):
    page = tables("symbol", "sun", "--tone", "positive")
    assert [(row["total_return_pct"], row["headlines"]) for row in page["summary"]] == [
        (-62.5, 6)
    ]
    assert {row["headline"] for row in page["headlines"]} == {"Sun soars", "Sun gains"}
    assert page["impact"][0]["pairs"] == 5


def test_comparison_page(tables):
    page = tables("compare", "sun", "acme", "unknown")
    assert sorted(row["total_news"] for row in page["metrics"]) == [0, 0, 6]
    assert [row["shared_days"] for row in page["correlations"]] == [5] * 4


def test_layers_page(tables, home):
    page = tables("layers")
    bytes_on_disk = sum(
        file.stat().st_size for file in (home / "lake" / "bronze").rglob("*.json")
    )
    assert {row["layer_bytes"] for row in page["bronze"]} == {bytes_on_disk}
    assert sorted(row["line_no"] for row in page["bronze_preview"]) == sorted(
        [*range(1, 7)] * 3
    )
    assert sum(row["records"] for row in page["silver"]) == 18
    assert sum(row["bronze_records"] or 0 for row in page["runs"]) == 18


def test_browse_and_sql_commands(command, capsys):
    assert command("browse", "news_headlines", "--where", "headline", "CRASH") == 0
    assert command("sql", "SELECT max(close) FROM daily_prices") == 0
    stdout = capsys.readouterr().out
    assert (
        "Sun crashes" in stdout and "Sun dips" not in stdout and "36.00000000" in stdout
    )


def test_reconcile_finds_no_drift_after_fresh_load(tables):
    assert [row["drift"] for row in tables("reconcile")["drift"]] == [0] * 9


def test_merge_versions_reads_from_either_layer(spark, command, home):
    assert (
        command("merge-versions")
        == command("merge-versions", "--date", "2025-06-30")
        == 0
    )
    assert (
        len(rows(silver.current_records_table(Lake(spark, str(home / "lake"))).read()))
        == 18
    )


def test_stream_ingests_from_dataset_folder(command, home, awkward_dir, tmp_path):
    landing_dir = tmp_path / "candle_payloads.parquet"
    landing_dir.mkdir()
    (landing_dir / "0.parquet").write_bytes(
        Path(awkward_dir, landing_dir.name).read_bytes()
    )
    assert command("stream", "candles", "--dataset", tmp_path) == 0
    assert list((home / "lake" / "current" / "live_daily_prices").rglob("*.parquet"))


def test_recent_records_option_limits_stock_ingestion(spark, command, home, tmp_path):
    input_args = ["--stocks-folder", home / "Stocks", "--crypto-folder", home / "coins"]
    options = [
        "--layer",
        "bronze",
        "--skip-crypto",
        "--recent-records",
        4,
        "--lake",
        tmp_path,
    ]
    assert cli.main(["run", *map(str, input_args + options)]) == 0
    assert rows(Lake(spark, str(tmp_path)).bronze.lines(), "feed") == [("stocks",)] * 4


def test_learn_tone_labels_every_headline(command, home, awkward_dir):
    assert (
        command("learn-tone", "--dataset", awkward_dir, "--hold-out-from", "2025-04-01")
        == 0
    )
    assert pq.read_table(home / "lake" / "current" / "headline_tones").num_rows == 6


def test_predefined_query_runs_by_name(command, awkward_dir, capsys):
    assert cli.main(["query", "refused_comparisons", "--dataset", awkward_dir]) == 0
    assert "too_many" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["run"],
        ["silver", "--date", "2020-01-01"],
        ["compare", "sun", "SUN"],
        ["stream", "charts"],
    ],
)
def test_missing_input_returns_nonzero_exit_code(command, arguments):
    assert command(*arguments) == 1
