"""Test the CLI end to end, from table creation to published exports."""

from datetime import date, datetime

import pytest

from ratebook import Table, schemas
from ratebook.cli import main
from ratebook.plans.exports.publications import CURRENCY_MAP_SCHEMA, HISTORY_SCHEMA
from ratebook.sources.csv_export import read_export
from ratebook.sources.named_table import NamedTable
from tests.helpers import to_multiset, make_df, write_rows
from tests.worked_example import DAILY_LOAD, MORNING, NEW, OBSERVATIONS, STORED


@pytest.fixture
def run(spark):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([command, *flags], spark)

    return run_command


@pytest.fixture
def inputs(example):
    return lambda name: f"{example.folder}/{name}.parquet"


def test_end_to_end_from_vendor_files_to_exports(spark, run, inputs, tmp_path):
    table_names = "indx_index_data", "indx_granularity_item"
    table_names += "indx_index_definition", "indx_granularity_levels"
    store_path, items_path, definitions_path, levels_path = (
        tmp_path / name for name in table_names
    )
    inbox = tmp_path / "inbox"
    rates_path = tmp_path / "vendor/rates"
    currencies_path = inputs("iso_currency_map")
    for name in table_names:
        run("create-table", table=name, output=tmp_path / name)
    run("register-index", definitions=definitions_path, levels=levels_path)
    run("register-pairs", currencies=currencies_path, target=items_path)
    inbox.mkdir()

    # The vendor files are synthetic; the second one contains late-arriving data.
    for i, line in enumerate(["EUR,2020-01-03,2,0.5", "EUR,2019-12-31,4,0.25"]):
        (inbox / f"{i}.csv").write_text(line)
        run("ingest-files", inbox=inbox, output=rates_path.parent)
        run("daily-update", rates=rates_path, items=items_path, target=store_path)
    assert Table.open(spark, str(store_path)).read().count() == 2
    run(
        "fill-gaps",
        missing="keys",
        rates=rates_path,
        items=items_path,
        target=store_path,
    )
    run("compact", target=store_path, partitions=4884)
    run(
        "export-history",
        observations=store_path,
        items=items_path,
        output=tmp_path / "history",
    )
    run(
        "export-currencies",
        rates=rates_path,
        items=items_path,
        currencies=currencies_path,
        output=tmp_path / "map",
    )
    run(
        "query", name="store.index_freshness", data=tmp_path, output=tmp_path / "report"
    )

    history_df = read_export(spark, str(tmp_path / "history"), HISTORY_SCHEMA)
    assert to_multiset(
        history_df.select("granularity1", "data_value", "data_year")
    ) == to_multiset(
        [
            ("EURUSD", 2, 2020),
            ("USDEUR", 0.5, 2020),
            ("EURUSD", 4, 2019),
            ("USDEUR", 0.25, 2019),
        ]
    )
    assert to_multiset(
        read_export(spark, str(tmp_path / "map"), CURRENCY_MAP_SCHEMA)
    ) == to_multiset([("EUR", "Euro")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert to_multiset(
        report_df.select("ticker", "row_count", "last_date")
    ) == to_multiset([("FX", 4, NEW)])


def test_daily_update_reads_settings_from_flags(run, inputs, store):
    run(
        "daily-update",
        rates=inputs("fx_rates_usd"),
        items=inputs("indx_granularity_item"),
        target=store.root,
        index_id=5,
        level_id=7,
        exclude="CAD",
        since=STORED,
        loaded_at="2021-02-03 04:05",
    )

    assert to_multiset(store.latest().read([5])) == to_multiset(
        [(5, 30, NEW, 1.28, datetime(2021, 2, 3, 4, 5))]
    )


def test_loads_append_to_catalog_table(spark, run, inputs, tmp_path):
    spark.sql(
        "CREATE TABLE shared_store (note string, data_value double, createdate timestamp_ntz, "
        "data_timestamp date, granularity_item_id int, index_id int) "
        f"USING parquet PARTITIONED BY (index_id) LOCATION '{tmp_path}'"
    )
    NamedTable(spark, "shared_store").append(
        make_df(spark, OBSERVATIONS, schemas.OBSERVATIONS)
    )
    input_paths = {
        "rates": inputs("fx_rates_usd"),
        "items": inputs("indx_granularity_item"),
    }

    for _ in range(2):
        run(
            "daily-update",
            target="catalog:default.shared_store",
            loaded_at=MORNING,
            **input_paths,
        )
    rows_before_backfill = to_multiset(
        spark.table("shared_store").select(*schemas.OBSERVATIONS.names)
    )
    run("fill-gaps", missing="keys", target="catalog:shared_store", **input_paths)

    assert rows_before_backfill == to_multiset(
        OBSERVATIONS + [(*row, MORNING) for row in DAILY_LOAD]
    )
    assert spark.table("shared_store").count() == rows_before_backfill.total() + 4


def test_source_supports_column_mapping(run, inputs, example, store, tmp_path):
    vendor_path = str(tmp_path / "vendor")
    column_mapping = {"rate_date": "Date", "iso_currency": "iso code"}
    example.rates.withColumnsRenamed(column_mapping).write.parquet(vendor_path)

    rates_source = f"{vendor_path}#rate_date=Date,iso_currency=iso code"
    run(
        "daily-update",
        rates=rates_source,
        items=inputs("indx_granularity_item"),
        target=store.root,
    )

    assert to_multiset(
        store.latest().written_since(store).drop("createdate")
    ) == to_multiset(DAILY_LOAD)


def test_query_reads_parameters_from_flags(spark, example, tmp_path):
    output_path = str(tmp_path / "history")
    command = ["query", "--name=worksheet.rate_history", f"--data={example.folder}"]
    query_args = [
        "--parameter",
        "code=EUR",
        "--parameter",
        "after=2020-01-02",
        "--output",
        output_path,
    ]

    main([*command, *query_args], spark)

    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        [("EUR", NEW, 1.28, 0.78)]
    )
    with pytest.raises(ValueError, match="takes .*after.*code.*rows"):
        main([*command, "--parameter", "currency=EUR"], spark)


def test_maintenance_commands(run, inputs, store, tmp_path, capsys):
    index_list_path = inputs("index_id_list")
    staged_path = write_rows(
        tmp_path / "staged.parquet", [(NEW, "2", "1", "4884")], schemas.STAGED
    )

    run("deduplicate", listed=index_list_path, target=store.root)
    run("purge", items=inputs("indx_granularity_item"), target=store.root)
    batch_options = {
        "staged": staged_path,
        "batch_folder": tmp_path,
        "loaded_at": MORNING,
    }
    run("merge-batch", listed=index_list_path, target=store.root, **batch_options)
    run("unused-folders", target=store.root)

    assert to_multiset(store.latest().read()) == to_multiset(
        [*OBSERVATIONS[1:-1], (4884, 1, NEW, 2.0, MORNING)]
    )
    assert capsys.readouterr().out.splitlines() == store.latest().unused_folders() != []


def test_load_by_name_command(run, inputs, store, tmp_path):
    items_path = write_rows(
        tmp_path / "i.parquet", [(9, 58, "DEM", None, "MARK ", None)], schemas.ITEMS
    )
    vendor_paths = {
        "rates": inputs("fx_rates_usd"),
        "currencies": inputs("iso_currency_map"),
    }

    run("load-by-name", items=items_path, target=store.root, **vendor_paths)

    assert to_multiset(
        store.latest().written_since(store).drop("createdate")
    ) == to_multiset([(4789, 9, NEW, 0.5)])


def test_catch_up_and_streaming_commands(spark, run, inputs, store, tmp_path):
    inbox = tmp_path / "inbox"
    items_path = inputs("indx_granularity_item")
    rate_date = date(2020, 2, 3)
    write_rows(
        inbox / "feed.parquet",
        [(1, MORNING, "s", "EUR", rate_date, 2.0, 0.5)],
        schemas.FEED,
    )

    def run_stream(command, **options):
        output_path = tmp_path / command
        checkpoint_path = tmp_path / f"{command}-checkpoint"
        run(
            command,
            inbox=inbox,
            output=output_path,
            checkpoint=checkpoint_path,
            **options,
        )
        return str(output_path)

    run(
        "catch-up",
        feed=inbox,
        items=items_path,
        target=store.root,
        output=tmp_path / "log",
    )
    rates_path = run_stream("stream-rates", items=items_path)
    index_path = run_stream(
        "stream-index", items=items_path, observations=inputs("indx_index_data")
    )
    board_path = run_stream("stream-feed", job="board")

    assert to_multiset(spark.read.parquet(str(tmp_path / "log"))) == to_multiset(
        [(STORED, STORED, rate_date, 2, 0)]
    )
    assert spark.read.parquet(rates_path).count() == 2
    assert Table.open(spark, index_path).read().count() == 4
    assert to_multiset(Table.open(spark, board_path).read()) == to_multiset(
        [("EUR", rate_date, 2.0, 0.5, MORNING, 1)]
    )


def test_exits_on_missing_required_flag(run):
    with pytest.raises(SystemExit):
        run("daily-update", rates="somewhere")


def test_rejects_input_with_missing_columns(run, inputs, store):
    items_path = inputs("indx_granularity_item")
    with pytest.raises(ValueError, match="lacks the columns .*exch_rate_usd"):
        run(
            "daily-update",
            rates=inputs("iso_currency_map"),
            items=items_path,
            target=store.root,
        )
