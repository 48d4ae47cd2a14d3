"""Declared schemas of the input tables and of the staged bank rows.

Inputs are read with these schemas so that nothing is inferred and a column
that changes type upstream fails the read instead of changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

DEPOSIT_REQUESTS = T.StructType([
    T.StructField("log_id", T.StringType()),
    T.StructField("ref_no", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("log_date_time", T.TimestampType()),
    T.StructField("amount", MONEY),
    T.StructField("client_id", T.StringType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("agg_id", T.StringType()),
    T.StructField("processing_status", T.StringType()),
    T.StructField("processing_desc", T.StringType()),
    T.StructField("trans_type", T.StringType()),
])

WALLET_OWNERS = T.StructType([
    T.StructField("retailer_id", T.StringType()),
    T.StructField("ret_wallet_id", T.StringType()),
])

WALLET_LEDGER = T.StructType([
    T.StructField("ledger_entry_id", T.LongType()),
    T.StructField("unique_identification_no", T.StringType()),
    T.StructField("retailer_wallet_id", T.StringType()),
    T.StructField("transfer_date", T.TimestampType()),
    T.StructField("amount_transferred", MONEY),
    T.StructField("trans_type", T.StringType()),
    T.StructField("comments", T.StringType()),
])

LIMIT_APPROVALS = T.StructType([
    T.StructField("identificationnumber", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("txn_date_time", T.TimestampType()),
    T.StructField("accept_date_time", T.TimestampType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])

LIMIT_TOPUPS = T.StructType([
    T.StructField("topup_id", T.LongType()),
    T.StructField("source_tid", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("txn_date_time", T.TimestampType()),
])

# One row per data row of a bank workbook, every cell as the text in the sheet.
BANK_MIS_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("cdm_card_num", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_amount", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("fncl_posted_date", T.StringType()),
    T.StructField("time_of_deposit", T.StringType()),
])

BANK_STATEMENT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("narration", T.StringType()),
    T.StructField("credit_amount", MONEY),
    T.StructField("debit_amount", MONEY),
])

# What each settlement batch of the bank pays for, by row of the bank's files.
BANK_SETTLEMENT_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("deposit_day", T.DateType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("settled_amount", MONEY),
])

# Bank files that were delivered again, numbered from the second delivery.
BANK_MIS_RESENDS = T.StructType([BANK_MIS_ROWS["source_file"], T.StructField("delivery_no", T.IntegerType()),
                                 *BANK_MIS_ROWS.fields[1:]])

# The typed staging table the bank rows are loaded into.
BANK_STAGED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("cdm_card_num", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_amount", MONEY),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("fncl_posted_date", T.TimestampType()),
    T.StructField("time_of_deposit", T.StringType()),
])

# Rows set aside by the bank load, with the reason they could not be read.
BANK_QUARANTINE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("bad_amount", T.BooleanType()),
    T.StructField("bad_date", T.BooleanType()),
    T.StructField("transaction_amount", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
])

BANK_CELLS = ["request_id", "cdm_card_num", "transaction_id", "transaction_amount",
              "transaction_date", "fncl_posted_date", "time_of_deposit"]

INPUTS = {
    "deposit_requests": DEPOSIT_REQUESTS,
    "wallet_owners": WALLET_OWNERS,
    "wallet_ledger": WALLET_LEDGER,
    "limit_approvals": LIMIT_APPROVALS,
    "limit_topups": LIMIT_TOPUPS,
    "bank_mis_rows": BANK_MIS_ROWS,
    "bank_statement_lines": BANK_STATEMENT_LINES,
    "bank_settlement_items": BANK_SETTLEMENT_ITEMS,
    "bank_mis_resends": BANK_MIS_RESENDS,
}
