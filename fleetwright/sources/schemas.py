"""Explicit schemas for the input tables.

Explicit schemas avoid a schema inference pass and keep the ``ds`` and ``hh`` partition columns as
strings, which Spark would otherwise infer as numbers.
"""

ORDER_FORECAST_SCHEMA = (
    "warehouse string, forecast_date date, forecast_hour int, forecasted_orders bigint"
)

# potenial_utilization (misspelled in the source data) is the productivity in orders per rider-hour.
WAREHOUSE_UTILIZATION_SCHEMA = (
    "warehouse string, city string, potenial_utilization double"
)

FORECAST_REVISIONS_SCHEMA = (
    f"revision_id bigint, {ORDER_FORECAST_SCHEMA}, issued_at timestamp_ntz"
)

INPUT_SHEETS_SCHEMA = "sheet_id bigint, sheet_kind string, sheet_text string"

SHIFT_SKELETONS_SCHEMA = "skeleton string, shift_no int, hours_text string"

CITY_SKELETONS_SCHEMA = "city string, skeleton string"

PACKAGE_SNAPSHOTS_SCHEMA = """
    package_id string,
    venture string,
    courier_name string,
    current_lm_node_name string,
    package_type string,
    origin_type string,
    shipping_type string,
    payment_type string,
    reship_flag string,
    tracking_number string,
    fulfillment_type string,
    fm_3pl_name string,
    lm_3pl_name string,
    lm_node_name string,
    lvl2_destination_address_name string,
    lvl3_destination_address_name string,
    seller_name string,
    lvl1_current_status string,
    is_pre_apollo int,
    order_creation_ts timestamp_ntz,
    lvl2_in_success_in_sort_center_ts timestamp_ntz,
    lvl1_shipped_ts timestamp_ntz,
    lvl1_delivered_updated_ts timestamp_ntz,
    lvl1_delivery_failed_updated_ts timestamp_ntz,
    lvl1_on_the_way_back_to_shipper_ts timestamp_ntz,
    lvl1_returned_to_shipper_updated_ts timestamp_ntz,
    ds string
"""

TRADE_LINES_SCHEMA = "package_number string, business_area string, ds string"

STATUS_HISTORY_SCHEMA = """
    unit_code string, venture string, action string, create_at timestamp_ntz, ds string, hh string
"""

LEGACY_STATUS_HISTORY_SCHEMA = """
    package_id string, venture string, status string, created_at timestamp_ntz, ds string, hh string
"""
