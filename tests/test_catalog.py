"""Test the registration of index definitions, granularity levels and currency pairs."""

from ratebook import schemas
from ratebook.plans.catalog import registration
from ratebook.plans.catalog.registration import CURRENCY_LEVEL, FX_DEFINITION
from tests.helpers import to_multiset, make_df
from tests.worked_example import ITEMS


def test_register_pairs_assigns_next_ids_in_ticker_order_and_is_idempotent(example):
    items = example.writable_copy("indx_granularity_item")

    updated_items = registration.register_pairs(example.currencies, items)

    assert to_multiset(updated_items.read()) == to_multiset(
        [
            *ITEMS,
            (31, 58, "DEMUSD", None, "Mark to USD", None),
            (32, 58, "USDDEM", None, "USD to Mark", None),
            (33, 58, "USDUSD", None, " to USD", None),
        ]
    )
    assert (
        registration.register_pairs(example.currencies, updated_items).version
        == updated_items.version
    )


def test_insert_row_if_absent_keeps_existing_row_on_id_conflict(example):
    definitions = example.writable_copy("indx_index_definition")

    for row in FX_DEFINITION, FX_DEFINITION._replace(ticker="OTHER"):
        definitions = registration.insert_row_if_absent(definitions, row)

    assert to_multiset(definitions.read()) == to_multiset([FX_DEFINITION])


def test_definitions_are_matched_case_insensitively_and_listed_with_levels(spark):
    rows = [
        (id_, ticker, "USD", None)
        for id_, ticker in enumerate(["Fx  ", " FX", "FXX", None])
    ]
    matched_df = registration.find_definitions(
        make_df(spark, rows, schemas.DEFINITIONS), "fX"
    )

    entries_df = registration.list_registry_entries(
        matched_df, make_df(spark, [CURRENCY_LEVEL], schemas.LEVELS)
    )

    assert to_multiset(entries_df) == to_multiset(
        [
            ("definition", 0, "Fx  ", "USD", None),
            ("level", 58, "Currency", "CURRENCY", "National Currencies"),
        ]
    )
