"""Explicit schemas of the stored tables and of the typed instrument master.

Tables are always read with these schemas, never by inference, so a drifted
file fails loudly instead of changing column types downstream.
"""

from __future__ import annotations

TABLE_DDL = {
    "quote_log": "msg_id bigint, received_at timestamp_ntz, message_code int, http_status int, "
    "content_type string, body string",
    "master_dumps": "snapshot_date date, segment string, line string, downloaded_at timestamp_ntz",
    "option_bars": "name string, datetime timestamp_ntz, open decimal(7,2), high decimal(7,2), "
    "low decimal(7,2), close decimal(7,2), volume bigint, oi bigint",
    "order_events": "event_id bigint, app_order_id bigint, client_id string, exchange_segment string, "
    "exchange_instrument_id bigint, order_side string, order_type string, product_type string, "
    "time_in_force string, order_quantity int, order_status string, cumulative_quantity int, "
    "order_average_traded_price string, last_update_datetime string, order_generated_datetime string, "
    "cancel_reject_reason string, order_unique_identifier string, order_price decimal(12,2), "
    "polled_at timestamp_ntz",
    "positions": "id bigint, strategy_id bigint, broker_id bigint, order_id bigint, exchange string, "
    "instrument string, underlying string, expiry string, instrument_type string, strike int, "
    "option_type string, txn_type string, condition_type string, quantity int, run_counter int, "
    "product_type string, deployment_type string, entry_date timestamp_ntz, created_at timestamp_ntz, "
    "traded_price decimal(10,2), amount decimal(12,1)",
    "subscribers": "id bigint, customer_id bigint, strategy_id bigint, broker_id bigint, run_counter int, "
    "is_active string, start_date date, end_date date, created_at timestamp_ntz, updated_at timestamp_ntz",
    "strategies": "id bigint, name string, min_multiplier int, capital_required decimal(12,2), "
    "price_per_month decimal(10,2), description string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "strategy_params": "id bigint, name string, strategy_id bigint, script_name string, start_time string, "
    "repair_time string, end_time string, target decimal(7,2), stop_loss decimal(7,2), "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
    "report_lines": "report_id bigint, file_name string, line_no int, line string",
    "subscription_actions": "action_id bigint, action_ts timestamp_ntz, client_id string, exchange_segment int, "
    "exchange_instrument_id bigint, message_code int, action string",
    "products": "prd_id bigint, name string, price decimal(10,2), category_id bigint, prd_dtls string, "
    "seq_id bigint",
    "inventory": "inv_id bigint, category_id bigint, warehouse string, quantity int, updated_at timestamp_ntz",
}

# Fields of one futures-and-options master line, in file order, with their types.
MASTER_FIELDS = [
    ("exchange_segment", "string"),
    ("exchange_instrument_id", "bigint"),
    ("instrument_type", "int"),
    ("name", "string"),
    ("description", "string"),
    ("series", "string"),
    ("name_with_series", "string"),
    ("instrument_id", "bigint"),
    ("price_band_high", "decimal(12,2)"),
    ("price_band_low", "decimal(12,2)"),
    ("freeze_qty", "int"),
    ("tick_size", "decimal(12,2)"),
    ("lot_size", "int"),
    ("underlying_instrument_id", "bigint"),
    ("underlying_index_name", "string"),
    ("contract_expiration", "timestamp_ntz"),
    ("strike_price", "decimal(10,2)"),
    ("option_type", "int"),
]
FO_FIELD_COUNT = 18  # futures-and-options lines carry all fields
CM_FIELD_COUNT = 13  # cash-segment lines stop after lot_size

MASTER_COLUMNS = ["snapshot_date"] + [name for name, _ in MASTER_FIELDS] + ["field_count"]

# The ten columns of an instrument-universe row.
UNIVERSE_COLUMNS = [
    "exchange_segment",
    "instrument_type",
    "exchange_instrument_id",
    "name",
    "description",
    "series",
    "underlying_index_name",
    "contract_expiration",
    "strike_price",
    "option_type",
]

BAR_COLUMNS = ["name", "datetime", "open", "high", "low", "close", "volume", "oi"]
