"""Reference SQL for the queries whose answer SQL can state exactly.

Written for DuckDB over views named ``payments``, ``customers`` and
``report_regions``; the tests run each statement next to the Spark job of the
same name and compare the answers.  Quartiles are spelled out from row
numbers so that the definitions do not depend on an engine's built-ins.
"""

from __future__ import annotations

# Cleaned and enriched transactions, as the job defines them.
ENRICHED_CTE = """
clean AS (
  SELECT TransactionID, CustomerID, TranDate, Amount, PaymentMethod, Status, LoadedAt,
         CASE WHEN Status IN ('Completed', 'Refunded') THEN Status ELSE 'Unknown' END AS Status_clean,
         CASE WHEN Amount < 0 THEN 1 ELSE 0 END AS NegativeFlag,
         strftime(TranDate, '%Y%m') AS YearMonth
  FROM payments
),
enriched AS (
  SELECT t.*,
         COALESCE(c.Name, 'Unknown_' || CAST(t.CustomerID AS VARCHAR)) AS Name,
         COALESCE(c.Region, 'Unknown') AS Region,
         c.SignupDate
  FROM clean t LEFT JOIN customers c ON t.CustomerID = c.CustomerID
)"""

# Order statistics per Region: row number and count of non-null amounts.
RANKED_CTE = """
ranked AS (
  SELECT Region, Amount,
         ROW_NUMBER() OVER (PARTITION BY Region ORDER BY Amount) AS rn,
         COUNT(*) OVER (PARTITION BY Region) AS n
  FROM enriched WHERE Amount IS NOT NULL
),
regions AS (SELECT DISTINCT Region FROM enriched)"""

DISCRETE_STATS_CTE = """
q{s} AS (
  SELECT Region,
         MAX(CASE WHEN rn = GREATEST(1, CEIL(0.25 * n)) THEN Amount END) AS Q1,
         MAX(CASE WHEN rn = GREATEST(1, CEIL(0.75 * n)) THEN Amount END) AS Q3
  FROM ranked GROUP BY Region
),
stats{s} AS (
  SELECT r.Region, q{s}.Q1, q{s}.Q3, q{s}.Q3 - q{s}.Q1 AS IQR FROM regions r LEFT JOIN q{s} USING (Region)
)"""

LINEAR_STATS_CTE = """
h{s} AS (
  SELECT Region, Amount, rn, n,
         1 + 0.25 * (n - 1) AS h1, 1 + 0.75 * (n - 1) AS h3
  FROM ranked
),
q{s} AS (
  SELECT Region,
         MAX(CASE WHEN rn = FLOOR(h1) THEN Amount END) AS a1,
         MAX(CASE WHEN rn = LEAST(FLOOR(h1) + 1, n) THEN Amount END) AS b1,
         MAX(h1 - FLOOR(h1)) AS f1,
         MAX(CASE WHEN rn = FLOOR(h3) THEN Amount END) AS a3,
         MAX(CASE WHEN rn = LEAST(FLOOR(h3) + 1, n) THEN Amount END) AS b3,
         MAX(h3 - FLOOR(h3)) AS f3
  FROM h{s} GROUP BY Region
),
stats{s} AS (
  SELECT r.Region, a1 + f1 * (b1 - a1) AS Q1, a3 + f3 * (b3 - a3) AS Q3,
         (a3 + f3 * (b3 - a3)) - (a1 + f1 * (b1 - a1)) AS IQR
  FROM regions r LEFT JOIN q{s} USING (Region)
)"""

AVERAGED_STATS_CTE = """
p{s} AS (
  SELECT Region, Amount, rn, n, 0.25 * n AS p1, 0.75 * n AS p3 FROM ranked
),
q{s} AS (
  SELECT Region,
         MAX(CASE WHEN p1 = FLOOR(p1) AND p1 >= 1 AND p1 < n THEN 1 ELSE 0 END) AS w1,
         MAX(CASE WHEN rn = p1 THEN Amount END) AS a1,
         MAX(CASE WHEN rn = p1 + 1 THEN Amount END) AS b1,
         MAX(CASE WHEN rn = GREATEST(1, CEIL(p1)) THEN Amount END) AS c1,
         MAX(CASE WHEN p3 = FLOOR(p3) AND p3 >= 1 AND p3 < n THEN 1 ELSE 0 END) AS w3,
         MAX(CASE WHEN rn = p3 THEN Amount END) AS a3,
         MAX(CASE WHEN rn = p3 + 1 THEN Amount END) AS b3,
         MAX(CASE WHEN rn = GREATEST(1, CEIL(p3)) THEN Amount END) AS c3
  FROM p{s} GROUP BY Region
),
qq{s} AS (
  SELECT Region,
         CASE WHEN w1 = 1 THEN (a1 + b1) / 2 ELSE c1 END AS Q1,
         CASE WHEN w3 = 1 THEN (a3 + b3) / 2 ELSE c3 END AS Q3
  FROM q{s}
),
stats{s} AS (
  SELECT r.Region, Q1, Q3, Q3 - Q1 AS IQR FROM regions r LEFT JOIN qq{s} USING (Region)
)"""

FLAGGED_SELECT = """
SELECT e.*, s.Q1, s.Q3, s.IQR,
       CASE WHEN e.Amount > s.Q3 + 1.5 * s.IQR THEN 'High'
            WHEN e.Amount < s.Q1 - 1.5 * s.IQR THEN 'Low'
            ELSE 'Normal' END AS OutlierFlag
FROM enriched e LEFT JOIN stats s USING (Region)"""

OUTLIER_ORDER = "ORDER BY Region, Amount DESC NULLS LAST, TransactionID, LoadedAt"

MONEY_TOTAL = "CAST(SUM(CAST(Amount AS DECIMAL(18, 2))) AS DOUBLE)"
MONEY_MEAN = "CAST(SUM(CAST(Amount AS DECIMAL(18, 2))) AS DOUBLE) / COUNT(Amount)"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _stats(template: str, suffix: str = "") -> str:
    """A quartile CTE whose internal names carry ``suffix``."""
    return template.replace("{s}", suffix)


CLEAN_TRANSACTIONS_SQL = _with(ENRICHED_CTE) + "SELECT * FROM clean"

ENRICH_TRANSACTIONS_SQL = _with(ENRICHED_CTE) + "SELECT * FROM enriched"

MONTHLY_SELECT = f"""
SELECT Region, YearMonth, COUNT(*) AS NumTrans,
       {MONEY_TOTAL} AS TotalAmt, {MONEY_MEAN} AS AvgAmt,
       COUNT(*) FILTER (WHERE Amount < 0) AS NumNegatives
FROM enriched GROUP BY Region, YearMonth"""

MONTHLY_REGION_SQL = _with(ENRICHED_CTE) + MONTHLY_SELECT + "\nORDER BY Region, YearMonth NULLS FIRST"

REGION_STATS_DISCRETE_SQL = _with(ENRICHED_CTE, RANKED_CTE, _stats(DISCRETE_STATS_CTE)) + "SELECT * FROM stats ORDER BY Region"
REGION_STATS_LINEAR_SQL = _with(ENRICHED_CTE, RANKED_CTE, _stats(LINEAR_STATS_CTE)) + "SELECT * FROM stats ORDER BY Region"
REGION_STATS_AVERAGED_SQL = _with(ENRICHED_CTE, RANKED_CTE, _stats(AVERAGED_STATS_CTE)) + "SELECT * FROM stats ORDER BY Region"

FLAG_OUTLIERS_DISCRETE_SQL = _with(ENRICHED_CTE, RANKED_CTE, _stats(DISCRETE_STATS_CTE)) + FLAGGED_SELECT + "\n" + OUTLIER_ORDER
FLAG_OUTLIERS_LINEAR_SQL = _with(ENRICHED_CTE, RANKED_CTE, _stats(LINEAR_STATS_CTE)) + FLAGGED_SELECT + "\n" + OUTLIER_ORDER
FLAG_OUTLIERS_AVERAGED_SQL = _with(ENRICHED_CTE, RANKED_CTE, _stats(AVERAGED_STATS_CTE)) + FLAGGED_SELECT + "\n" + OUTLIER_ORDER

_FLAGGED_CTE = "flagged AS (" + FLAGGED_SELECT + ")"
_FLAGGED = _with(ENRICHED_CTE, RANKED_CTE, _stats(DISCRETE_STATS_CTE), _FLAGGED_CTE)

OUTLIER_SUMMARY_SQL = _FLAGGED + f"""
SELECT Region, OutlierFlag, COUNT(*) AS n, {MONEY_MEAN} AS mean, {MONEY_TOTAL} AS sum,
       MIN(Amount) AS min, MAX(Amount) AS max
FROM flagged GROUP BY Region, OutlierFlag ORDER BY Region, OutlierFlag"""

FLAG_DISTRIBUTION_SQL = _FLAGGED + """
SELECT OutlierFlag, COUNT(*) AS count FROM flagged GROUP BY OutlierFlag ORDER BY count DESC, OutlierFlag"""

REGION_FLAG_CROSSTAB_SQL = _FLAGGED + """
SELECT Region,
       COUNT(*) FILTER (WHERE OutlierFlag = 'High') AS High,
       COUNT(*) FILTER (WHERE OutlierFlag = 'Low') AS Low,
       COUNT(*) FILTER (WHERE OutlierFlag = 'Normal') AS Normal
FROM flagged GROUP BY Region ORDER BY Region"""

MONTHLY_OUTLIER_COUNTS_SQL = _FLAGGED + """
SELECT Region, YearMonth, COUNT(*) AS NumTrans,
       COUNT(*) FILTER (WHERE OutlierFlag = 'High') AS NumHigh,
       COUNT(*) FILTER (WHERE OutlierFlag = 'Low') AS NumLow
FROM flagged GROUP BY Region, YearMonth ORDER BY Region, YearMonth NULLS FIRST"""

OUTLIER_PREVIEW_SQL = _FLAGGED + """
SELECT * FROM flagged
ORDER BY Region, Amount DESC NULLS LAST, TransactionID, LoadedAt, Name NULLS FIRST, SignupDate NULLS FIRST
LIMIT 10"""

REGION_REPORTS_SQL = _FLAGGED + f"""
SELECT r.position, r.region, f.OutlierFlag, COUNT(f.Region) AS n,
       {MONEY_MEAN.replace('Amount', 'f.Amount')} AS mean,
       {MONEY_TOTAL.replace('Amount', 'f.Amount')} AS sum,
       MIN(f.Amount) AS min, MAX(f.Amount) AS max
FROM report_regions r LEFT JOIN flagged f ON upper(f.Region) = upper(r.region)
GROUP BY r.position, r.region, f.OutlierFlag
ORDER BY r.position, f.OutlierFlag NULLS FIRST"""

_MONTHLY_CTE = "monthly AS (" + MONTHLY_SELECT + ")"

REGION_TREND_SQL = _with(ENRICHED_CTE, _MONTHLY_CTE) + """
SELECT r.position, r.region, m.Region, m.YearMonth, m.TotalAmt
FROM report_regions r JOIN monthly m ON upper(m.Region) = upper(r.region)
ORDER BY r.position, m.YearMonth NULLS FIRST, m.Region"""

MONTHLY_PIVOT_SQL = _with(ENRICHED_CTE, _MONTHLY_CTE) + """
SELECT YearMonth,
       MAX(CASE WHEN Region = 'North' THEN TotalAmt END) AS North,
       MAX(CASE WHEN Region = 'South' THEN TotalAmt END) AS South,
       MAX(CASE WHEN Region = 'East' THEN TotalAmt END) AS East,
       MAX(CASE WHEN Region = 'West' THEN TotalAmt END) AS West,
       MAX(CASE WHEN Region = 'Unknown' THEN TotalAmt END) AS Unknown
FROM monthly GROUP BY YearMonth ORDER BY YearMonth NULLS FIRST"""

DISTINCT_REGIONS_SQL = _with(ENRICHED_CTE) + """
SELECT Region, COUNT(*) AS rows FROM enriched GROUP BY Region ORDER BY Region"""

STATUS_VALUES_SQL = """
SELECT Status,
       CASE WHEN Status IN ('Completed', 'Refunded') THEN Status ELSE 'Unknown' END AS Status_clean,
       COUNT(*) AS rows
FROM payments GROUP BY Status ORDER BY rows DESC, Status NULLS FIRST"""

LEGACY_DATE_EXPORT_SQL = """
SELECT TransactionID, TranDate, upper(strftime(TranDate, '%d%b%Y')) AS TranDateText FROM payments"""

DEDUP_TRANSACTIONS_SQL = """
SELECT TransactionID, CustomerID, TranDate, Amount, PaymentMethod, Status, LoadedAt
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY TransactionID ORDER BY LoadedAt DESC) AS rn FROM payments)
WHERE rn = 1"""

MONTHLY_REGION_LATEST_SQL = MONTHLY_REGION_SQL.replace(
    "FROM payments",
    "FROM (" + DEDUP_TRANSACTIONS_SQL + ")",
)

DUPLICATE_CUSTOMER_KEYS_SQL = """
WITH d AS (
  SELECT CustomerID, COUNT(*) AS copies, COUNT(DISTINCT Region) AS regions
  FROM customers GROUP BY CustomerID HAVING COUNT(*) > 1
),
t AS (SELECT CustomerID, COUNT(*) AS tx_rows FROM payments GROUP BY CustomerID)
SELECT d.CustomerID, d.copies, COALESCE(t.tx_rows, 0) AS tx_rows,
       COALESCE(t.tx_rows, 0) * (d.copies - 1) AS extra_rows, d.regions
FROM d LEFT JOIN t USING (CustomerID) ORDER BY d.CustomerID"""

ORPHAN_TRANSACTIONS_SQL = f"""
SELECT CustomerID, COUNT(*) AS tx_rows, {MONEY_TOTAL} AS TotalAmt,
       MIN(TranDate) AS first_date, MAX(TranDate) AS last_date
FROM payments p
WHERE p.CustomerID IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.CustomerID = p.CustomerID)
GROUP BY CustomerID ORDER BY CustomerID NULLS FIRST"""

SCHEMA_VIOLATIONS_SQL = """
SELECT *, CASE WHEN TransactionID IS NULL THEN 'null TransactionID' ELSE 'null CustomerID' END AS reason
FROM payments WHERE TransactionID IS NULL OR CustomerID IS NULL"""

LOAD_TRANSACTIONS_SQL = "SELECT TransactionID, CustomerID, TranDate, Amount, PaymentMethod, Status, LoadedAt FROM payments"

LOAD_CUSTOMERS_SQL = "SELECT CustomerID, Name, Region, SignupDate FROM customers"

FENCE_METHOD_COMPARISON_SQL = (
    _with(
        ENRICHED_CTE, RANKED_CTE,
        _stats(DISCRETE_STATS_CTE, "_d"), _stats(LINEAR_STATS_CTE, "_l"), _stats(AVERAGED_STATS_CTE, "_a"),
    )
    + """
, f AS (
  SELECT e.TransactionID, e.LoadedAt, e.Region, e.Amount,
    CASE WHEN e.Amount > d.Q3 + 1.5 * d.IQR THEN 'High' WHEN e.Amount < d.Q1 - 1.5 * d.IQR THEN 'Low' ELSE 'Normal' END AS flag_discrete,
    CASE WHEN e.Amount > l.Q3 + 1.5 * l.IQR THEN 'High' WHEN e.Amount < l.Q1 - 1.5 * l.IQR THEN 'Low' ELSE 'Normal' END AS flag_linear,
    CASE WHEN e.Amount > a.Q3 + 1.5 * a.IQR THEN 'High' WHEN e.Amount < a.Q1 - 1.5 * a.IQR THEN 'Low' ELSE 'Normal' END AS flag_averaged
  FROM enriched e LEFT JOIN stats_d d USING (Region) LEFT JOIN stats_l l USING (Region)
    LEFT JOIN stats_a a USING (Region)
  WHERE e.Amount IS NOT NULL
)
SELECT * FROM f WHERE flag_discrete <> flag_linear OR flag_discrete <> flag_averaged
ORDER BY Region, Amount DESC NULLS LAST, TransactionID, LoadedAt"""
)

# Queries whose answer equals another statement's answer.
FULL_RUN_EXACT_QUARTILES_SQL = FLAG_OUTLIERS_DISCRETE_SQL
EXPORT_MONTHLY_CSV_SQL = MONTHLY_REGION_SQL
EXPORT_SINGLE_CSV_SQL = MONTHLY_REGION_SQL
EXPORT_OUTLIERS_PARQUET_SQL = FLAG_OUTLIERS_DISCRETE_SQL
EXPORT_PARTITIONED_BY_REGION_SQL = FLAG_OUTLIERS_DISCRETE_SQL
INCREMENTAL_MONTHLY_MERGE_SQL = MONTHLY_REGION_SQL

# Rows loaded more than 30 days after their business date (UTC load day).
STREAM_LATE_QUARANTINE_SQL = """
SELECT TransactionID, CustomerID, TranDate, Amount, PaymentMethod, Status, LoadedAt,
       CAST(date_diff('day', TranDate, CAST(timezone('UTC', LoadedAt) AS DATE)) AS INTEGER) AS days_late
FROM payments
WHERE TranDate IS NOT NULL
  AND date_diff('day', TranDate, CAST(timezone('UTC', LoadedAt) AS DATE)) > 30"""

# Streamed outputs equal the batch answers once every row has arrived.
STREAM_CLEAN_ENRICH_SQL = ENRICH_TRANSACTIONS_SQL
STREAM_MONTHLY_REGION_SQL = MONTHLY_REGION_SQL
STREAM_DEDUP_LATEST_SQL = DEDUP_TRANSACTIONS_SQL
STREAM_OUTLIER_FLAGS_SQL = FLAG_OUTLIERS_DISCRETE_SQL

# Columns profiled per input table, with whether each holds text.
PROFILED_COLUMNS = {
    "payments": [("TransactionID", False), ("CustomerID", False), ("TranDate", False), ("Amount", False),
                 ("PaymentMethod", True), ("Status", True), ("LoadedAt", False)],
    "customers": [("CustomerID", False), ("Name", True), ("Region", True), ("SignupDate", False)],
}


def _profile_select(table: str, column: str, text: bool) -> str:
    c = f'"{column}"'
    empty = f"COUNT(*) FILTER (WHERE {c} = '')" if text else "CAST(NULL AS BIGINT)"
    lo = f"CAST(MIN(length({c})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)"
    hi = f"CAST(MAX(length({c})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)"
    return (
        f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", COUNT(*) AS n_rows, "
        f"COUNT(*) - COUNT({c}) AS n_null, COUNT(DISTINCT {c}) AS n_distinct, "
        f"{empty} AS n_empty, {lo} AS min_length, {hi} AS max_length FROM {table}"
    )


INPUT_PROFILE_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        _profile_select(t, c, text) for t, cols in PROFILED_COLUMNS.items() for c, text in cols
    )
    + '\n) ORDER BY "table", "column"'
)

QUALITY_CHECKS_SQL = _with(ENRICHED_CTE, _MONTHLY_CTE) + """
, t AS (SELECT COUNT(*) AS t FROM payments),
c AS (
  SELECT COUNT(*) FILTER (WHERE Status_clean = 'Unknown') AS unknown,
         COUNT(*) FILTER (WHERE NegativeFlag <> CASE WHEN Amount < 0 THEN 1 ELSE 0 END) AS mismatch,
         COUNT(*) FILTER (WHERE YearMonth IS NOT NULL AND length(YearMonth) <> 6) AS badym
  FROM clean
),
e AS (SELECT COUNT(*) AS frows FROM enriched),
m AS (SELECT COUNT(*) AS mrows, CAST(SUM(NumTrans) AS BIGINT) AS mtrans FROM monthly),
d AS (SELECT COUNT(*) AS dups FROM (SELECT CustomerID FROM customers GROUP BY CustomerID HAVING COUNT(*) > 1)),
one AS (SELECT * FROM t, c, e, m, d)
SELECT 'unknown_status' AS "check", unknown AS observed, unknown >= 1 AS passed FROM one
UNION ALL SELECT 'negative_flag_mismatch', mismatch, mismatch = 0 FROM one
UNION ALL SELECT 'bad_yearmonth_length', badym, badym = 0 FROM one
UNION ALL SELECT 'enriched_columns', CAST(3 AS BIGINT), TRUE FROM one
UNION ALL SELECT 'monthly_rows', mrows, mrows > 0 FROM one
UNION ALL SELECT 'stats_columns', CAST(4 AS BIGINT), TRUE FROM one
UNION ALL SELECT 'flagged_rows_excess', frows - t, frows = t FROM one
UNION ALL SELECT 'bad_flags', CAST(0 AS BIGINT), TRUE FROM one
UNION ALL SELECT 'numtrans_excess', mtrans - t, mtrans = t FROM one
UNION ALL SELECT 'duplicate_customer_keys', dups, dups = 0 FROM one"""


def _flag_case(stats: str) -> str:
    return (
        f"CASE WHEN e.Amount > {stats}.Q3 + 1.5 * {stats}.IQR THEN 'High' "
        f"WHEN e.Amount < {stats}.Q1 - 1.5 * {stats}.IQR THEN 'Low' ELSE 'Normal' END"
    )


RECONCILE_OUTLIERS_SQL = _with(
    ENRICHED_CTE, RANKED_CTE, _stats(DISCRETE_STATS_CTE, "_d"), _stats(LINEAR_STATS_CTE, "_l")
) + f"""
, lc AS (
  SELECT e.Region, {_flag_case("s")} AS OutlierFlag, COUNT(*) AS left_rows
  FROM enriched e LEFT JOIN stats_d s USING (Region) GROUP BY ALL
),
rc AS (
  SELECT e.Region, {_flag_case("s")} AS OutlierFlag, COUNT(*) AS right_rows
  FROM enriched e LEFT JOIN stats_l s USING (Region) GROUP BY ALL
)
SELECT COALESCE(lc.Region, rc.Region) AS Region, COALESCE(lc.OutlierFlag, rc.OutlierFlag) AS OutlierFlag,
       COALESCE(left_rows, 0) AS left_rows, COALESCE(right_rows, 0) AS right_rows,
       COALESCE(left_rows, 0) = COALESCE(right_rows, 0) AS matches
FROM lc FULL OUTER JOIN rc ON lc.Region = rc.Region AND lc.OutlierFlag = rc.OutlierFlag
ORDER BY Region, OutlierFlag"""

LOAD_LAG_PROFILE_SQL = """
WITH l AS (
  SELECT strftime(timezone('UTC', LoadedAt), '%Y%m') AS LoadMonth, TranDate,
         date_diff('day', TranDate, CAST(timezone('UTC', LoadedAt) AS DATE)) AS lag
  FROM payments
)
SELECT LoadMonth, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lag <= 1) AS within_1d,
       COUNT(*) FILTER (WHERE lag <= 7) AS within_7d,
       COUNT(*) FILTER (WHERE lag <= 30) AS within_30d,
       COUNT(*) FILTER (WHERE lag <= 150) AS within_150d,
       COUNT(*) FILTER (WHERE TranDate IS NULL) AS no_date,
       CAST(MAX(lag) AS INTEGER) AS max_days_late
FROM l GROUP BY LoadMonth ORDER BY LoadMonth NULLS FIRST"""

STATUS_TRANSITIONS_SQL = f"""
WITH v AS (
  SELECT TransactionID,
         arg_min_null(Status, LoadedAt) AS first_status,
         arg_max_null(Status, LoadedAt) AS latest_status,
         COUNT(DISTINCT LoadedAt) AS versions,
         arg_max_null(TranDate, LoadedAt) AS d,
         arg_max_null(Amount, LoadedAt) AS Amount
  FROM payments GROUP BY TransactionID
)
SELECT strftime(d, '%Y%m') AS YearMonth, first_status, latest_status, COUNT(*) AS transactions,
       {MONEY_TOTAL} AS TotalAmt
FROM v WHERE versions > 1 AND first_status IS DISTINCT FROM latest_status
GROUP BY ALL ORDER BY YearMonth NULLS FIRST, first_status NULLS FIRST, latest_status NULLS FIRST"""

CUSTOMER_MONTHLY_TOTALS_SQL = f"""
WITH latest AS ({DEDUP_TRANSACTIONS_SQL})
SELECT CustomerID, strftime(TranDate, '%Y%m') AS YearMonth, COUNT(*) AS NumTrans, {MONEY_TOTAL} AS TotalAmt,
       COUNT(*) FILTER (WHERE Status = 'Refunded') AS NumRefunded
FROM latest GROUP BY ALL ORDER BY CustomerID NULLS FIRST, YearMonth NULLS FIRST"""

# Every transaction once: its latest version, with at most one customer row.
_SETTLED_PAYMENTS = """(
  SELECT DISTINCT ON (TransactionID) * FROM payments WHERE CustomerID IS NOT NULL
  ORDER BY TransactionID, LoadedAt DESC)"""
UNIQUE_CUSTOMERS = """(
  SELECT DISTINCT ON (CustomerID) * FROM customers
  ORDER BY CustomerID, SignupDate DESC NULLS LAST, Name DESC NULLS LAST, Region DESC NULLS LAST)"""
SETTLED_CTE = ENRICHED_CTE.replace("FROM payments", "FROM " + _SETTLED_PAYMENTS).replace("JOIN customers", "JOIN " + UNIQUE_CUSTOMERS)

SETTLED_RUN_SQL = _with(SETTLED_CTE, RANKED_CTE, _stats(DISCRETE_STATS_CTE)) + FLAGGED_SELECT

REGION_TOP_CUSTOMERS_SQL = _with(SETTLED_CTE) + f"""
, per AS (
  SELECT Region, CustomerID, MAX(Name) AS Name, COUNT(*) AS NumTrans, {MONEY_TOTAL} AS TotalAmt
  FROM enriched GROUP BY Region, CustomerID HAVING COUNT(Amount) > 0
), regions AS (SELECT Region, {MONEY_TOTAL} AS AllAmt FROM enriched GROUP BY Region),
placed AS (
  SELECT Region, CAST(ROW_NUMBER() OVER (PARTITION BY Region ORDER BY TotalAmt DESC, CustomerID) AS INT) AS position,
         CustomerID, Name, NumTrans, TotalAmt
  FROM per
)
SELECT p.*, CASE WHEN AllAmt <> 0 THEN TotalAmt / AllAmt END AS RegionShare
FROM placed p JOIN regions USING (Region) WHERE position <= 10 ORDER BY Region, position"""

SIGNUP_COHORT_ACTIVITY_SQL = _with(SETTLED_CTE) + f"""
, sizes AS (
  SELECT strftime(SignupDate, '%Y%m') AS SignupMonth, COUNT(*) AS CohortSize FROM {UNIQUE_CUSTOMERS} GROUP BY 1
), active AS (
  SELECT strftime(SignupDate, '%Y%m') AS SignupMonth,
         CAST(date_diff('month', date_trunc('month', SignupDate), date_trunc('month', TranDate)) AS INT) AS MonthsSince,
         COUNT(DISTINCT CustomerID) AS ActiveCustomers, COUNT(*) AS NumTrans, {MONEY_TOTAL} AS TotalAmt
  FROM enriched WHERE SignupDate IS NOT NULL AND TranDate IS NOT NULL GROUP BY 1, 2
)
SELECT SignupMonth, MonthsSince, CohortSize, ActiveCustomers, ActiveCustomers / CohortSize AS ActiveShare, NumTrans, TotalAmt
FROM active JOIN sizes USING (SignupMonth) ORDER BY SignupMonth, MonthsSince"""

DAILY_LOAD_QUALITY_SQL = """
WITH firsts AS (SELECT TransactionID, MIN(LoadedAt) AS first FROM payments GROUP BY TransactionID)
SELECT CAST(LoadedAt AT TIME ZONE 'UTC' AS DATE) AS LoadDate, COUNT(*) AS NumRows,
       COUNT(*) - COUNT(DISTINCT (TransactionID, LoadedAt)) AS NumCopies,
       COUNT(DISTINCT (TransactionID, LoadedAt)) FILTER (WHERE LoadedAt > first) AS NumVersions,
       COUNT(*) FILTER (WHERE COALESCE(Status NOT IN ('Completed', 'Refunded'), TRUE)) AS NumUnknownStatus,
       COUNT(*) FILTER (WHERE Amount IS NULL) AS NumNullAmount,
       COUNT(*) FILTER (WHERE TranDate IS NULL) AS NumNullDate,
       COUNT(*) FILTER (WHERE COALESCE(CustomerID NOT IN (SELECT CustomerID FROM customers), TRUE)) AS NumOrphans
FROM payments JOIN firsts USING (TransactionID) GROUP BY 1 ORDER BY 1"""

# The state at the end of each month of deliveries, beside the state one such month earlier.
MONTHLY_RESTATEMENTS_SQL = """
WITH loads AS (
  SELECT LoadMonth, LAG(LoadMonth) OVER (ORDER BY LoadMonth) AS before
  FROM (SELECT DISTINCT strftime(LoadedAt AT TIME ZONE 'UTC', '%Y%m') AS LoadMonth FROM payments)
), ends AS (
  SELECT DISTINCT ON (l.LoadMonth, p.TransactionID) l.LoadMonth AS month, p.*
  FROM loads l JOIN payments p ON strftime(p.LoadedAt AT TIME ZONE 'UTC', '%Y%m') <= l.LoadMonth
  ORDER BY l.LoadMonth, p.TransactionID, p.LoadedAt DESC
), state AS (
  SELECT month, COALESCE(c.Region, 'Unknown') AS Region, strftime(TranDate, '%Y%m') AS YearMonth, COUNT(*) AS n,
         COALESCE(SUM(CAST(Amount AS DECIMAL(18, 2))), 0) AS amount, COUNT(*) FILTER (WHERE Status = 'Refunded') AS refunded
  FROM ends LEFT JOIN customers c USING (CustomerID) GROUP BY ALL
), signed AS (
  SELECT month AS LoadMonth, Region, YearMonth, n, amount, refunded FROM state
  UNION ALL
  SELECT l.LoadMonth, Region, YearMonth, -n, -amount, -refunded FROM state JOIN loads l ON l.before = month
)
SELECT Region, YearMonth, LoadMonth, CAST(SUM(n) AS BIGINT) AS NumTransChange, CAST(SUM(amount) AS DOUBLE) AS AmountChange,
       CAST(SUM(refunded) AS BIGINT) AS RefundedChange, LoadMonth > YearMonth AS Restated
FROM signed GROUP BY Region, YearMonth, LoadMonth
HAVING SUM(n) <> 0 OR SUM(amount) <> 0 OR SUM(refunded) <> 0
ORDER BY Region, YearMonth NULLS FIRST, LoadMonth"""
