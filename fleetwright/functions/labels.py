"""Reporting labels for packages. All matching is case-sensitive and inputs are not trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.rules import first_match
from fleetwright.functions.text import contains_any

CROSSBORDER = "Crossborder"

# Last-mile provider types: own fleet, local partner or third party.
OWN_FLEET = "DEX"
LOCAL_PARTNER = "LMP"
THIRD_PARTY = "3PL"

# Own-fleet carrier aliases. The brand applies only outside the partner venture; the carriers apply everywhere.
OWN_FLEET_BRAND = "MM-ShopEX"
OWN_FLEET_CARRIERS = ("Forree", "For-WH")

# The venture where local partners operate some own-fleet stations, and the stations they operate.
PARTNER_VENTURE = "LK"
PARTNER_NODES = (
    "APR",
    "BAT",
    "POL",
    "HAT",
    "JFR",
    "LK-LMP-KES",
    "KMO",
    "ANU",
    "LK-LMP-SNT",
    "HMB",
    "MLT",
    "NSA",
    "GAL",
    "DAM",
    "NPT",
    "MON",
    "NSI",
    "MTL",
)

# Cities whose addresses don't follow the usual "City-Area" format, in order of precedence.
NAMED_CITIES = ("Colombo", "Kathmandu", "Lalitpur", "Landikotal")

# Seller types, and the name substrings that identify an in-house seller.
NORMAL_SELLER = "Normal"
IN_HOUSE_SELLER = "DFresh/Sourceco"
IN_HOUSE_SELLER_NAMES = ("Sourceco", "SourceCo", "DFresh", "Laughs Supermarket")


def shipping_provider(venture: Column, carrier: Column, node: Column) -> Column:
    """Classify the provider as own fleet, local partner or third party. Conditions on null inputs never match."""
    in_partner_venture = venture == PARTNER_VENTURE
    is_own_carrier = carrier.contains(OWN_FLEET)
    is_partner_operated = F.when(
        in_partner_venture & is_own_carrier, node.isin(*PARTNER_NODES)
    )
    is_own_fleet = (
        contains_any(carrier, OWN_FLEET_CARRIERS)
        | (~in_partner_venture & (is_own_carrier | carrier.contains(OWN_FLEET_BRAND)))
        | ~is_partner_operated
    )
    is_local_partner = carrier.contains(LOCAL_PARTNER) | is_partner_operated
    return first_match(
        [(is_own_fleet, OWN_FLEET), (is_local_partner, LOCAL_PARTNER)], THIRD_PARTY
    )


def courier_label(courier_name: Column) -> Column:
    """Replace commas in the courier name with hyphens, for downstream tools that split lines on commas."""
    return F.replace(courier_name, F.lit(","), F.lit("-"))


def shipping_category(origin_type: Column, shipping_type: Column) -> Column:
    """Return the shipping type, grouping all cross-border packages into one category."""
    return F.when(origin_type == CROSSBORDER, CROSSBORDER).otherwise(shipping_type)


def payment_category(payment_type: Column) -> Column:
    """Classify the payment as cash on delivery (any COD variant) or prepaid."""
    return F.when(payment_type.contains("COD"), "COD").otherwise("Prepaid")


def destination_city(address: Column) -> Column:
    """Return the first of ``NAMED_CITIES`` found in the address, or else the text before the first hyphen."""
    city_rules = ((address.contains(city), city) for city in NAMED_CITIES)
    return first_match(city_rules, F.substring_index(address, "-", 1))


def seller_type(seller_name: Column) -> Column:
    """Classify the seller as in-house or normal. A null seller is treated as normal."""
    return F.when(
        contains_any(seller_name, IN_HOUSE_SELLER_NAMES), IN_HOUSE_SELLER
    ).otherwise(NORMAL_SELLER)
