"""Tests for package labels, using hand-written cases to catch incorrect entries in the lookup lists."""

import pyarrow as pa

from fleetwright.functions import labels
from tests.support import sorted_rows

PARTNER_STATIONS = "APR BAT POL HAT JFR LK-LMP-KES KMO ANU LK-LMP-SNT HMB MLT NSA GAL DAM NPT MON NSI MTL".split()


def assert_labels(spark, label_fn, cases: list[tuple]) -> None:
    """Check ``label_fn`` against ``cases``, each a tuple of input values followed by the expected label."""
    table = pa.table(list(zip(*cases)), [f"column_{i}" for i in range(len(cases[0]))])
    df = spark.createDataFrame(table)
    input_columns = [df[name] for name in df.columns[:-1]]
    assert sorted_rows(
        df.select(*input_columns, label_fn(*input_columns))
    ) == sorted_rows(table)


def test_shipping_providers(spark):
    cases = [
        *(("LK", "LK-DEX", station, "LMP") for station in PARTNER_STATIONS),
        ("LK", "LK-DEX", "CMB", "DEX"),
        ("LK", "LK-DEX", "apr", "DEX"),
        ("LK", "LK-DEX", None, "3PL"),
        ("LK", "MM-ShopEX", "CMB", "3PL"),
        ("MM", "MM-ShopEX", None, "DEX"),
        ("PK", "PK-DEX", "APR", "DEX"),
        ("PK", "PK-LMP-Riders", None, "LMP"),
        (None, "PK-DEX", None, "3PL"),
        (None, "Forree", None, "DEX"),
        ("LK", "For-WH LMP", "APR", "DEX"),
        ("BD", None, None, "3PL"),
    ]
    assert_labels(spark, labels.shipping_provider, cases)
    assert len(labels.PARTNER_NODES) == len(PARTNER_STATIONS)


def test_destination_cities(spark):
    cases = [
        ("Greater Colombo - 07", "Colombo"),
        ("Lalitpur near Kathmandu", "Kathmandu"),
        ("Outside Lalitpur-Ring Road", "Lalitpur"),
        ("Khyber-Landikotal", "Landikotal"),
        ("Karachi - Clifton-2", "Karachi "),
        ("colombo 7", "colombo 7"),
        (None, None),
    ]
    assert_labels(spark, labels.destination_city, cases)


def test_seller_types(spark):
    in_house = [
        "Sourceco Ltd",
        "Colombo WH SourceCo",
        "My DFresh",
        "Laughs Supermarket 2",
    ]
    cases = [(name, "DFresh/Sourceco") for name in in_house] + [
        (name, "Normal") for name in ("dfresh", "Laughs", None)
    ]
    assert_labels(spark, labels.seller_type, cases)
