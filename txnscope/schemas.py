"""Declared input and output schemas of the transaction job."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("TransactionID", T.LongType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("TranDate", T.DateType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("Status", T.StringType()),
    T.StructField("LoadedAt", T.TimestampType()),
])

# Columns a transaction input must carry; LoadedAt is optional on input.
TRANSACTION_REQUIRED = ["TransactionID", "CustomerID", "TranDate", "Amount", "PaymentMethod", "Status"]

CUSTOMERS = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Region", T.StringType()),
    T.StructField("SignupDate", T.DateType()),
])

CUSTOMER_REQUIRED = ["CustomerID", "Name", "Region", "SignupDate"]

REPORT_REGIONS = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("region", T.StringType()),
])

CLEAN_COLUMNS = ["Status_clean", "NegativeFlag", "YearMonth"]
CUSTOMER_COLUMNS = ["Name", "Region", "SignupDate"]
STATS_COLUMNS = ["Q1", "Q3", "IQR"]

MONTHLY = T.StructType([
    T.StructField("Region", T.StringType()),
    T.StructField("YearMonth", T.StringType()),
    T.StructField("NumTrans", T.LongType()),
    T.StructField("TotalAmt", T.DoubleType()),
    T.StructField("AvgAmt", T.DoubleType()),
    T.StructField("NumNegatives", T.LongType()),
])

# Cleaned transactions with the attributes of their customer.
ENRICHED = T.StructType([
    *TRANSACTIONS.fields,
    T.StructField("Status_clean", T.StringType()),
    T.StructField("NegativeFlag", T.IntegerType()),
    T.StructField("YearMonth", T.StringType()),
    *CUSTOMERS.fields[1:],
])

# The outlier table: enriched transactions with the fences of their region.
OUTLIERS = T.StructType([
    *ENRICHED.fields,
    *[T.StructField(c, T.DoubleType()) for c in STATS_COLUMNS],
    T.StructField("OutlierFlag", T.StringType()),
])

# The outlier flags, in report order.
FLAGS = ["High", "Low", "Normal"]

# Status values kept as they are; every other value becomes UNKNOWN_STATUS.
ALLOWED_STATUS = ["Completed", "Refunded"]
UNKNOWN_STATUS = "Unknown"
UNKNOWN_REGION = "Unknown"
UNKNOWN_NAME_PREFIX = "Unknown_"

# Region names reported by default, in order.
DEFAULT_REPORT_REGIONS = ["North", "South", "East", "West", "Unknown"]
