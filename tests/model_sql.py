"""SQL statements of models, over the tables that each one reads."""

from __future__ import annotations

from uptake.ml.prepare import BINARY_FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES, SCALED_FEATURES
from uptake.operators.features import TRANSACTION_FEATURES
from uptake.operators.marts import DEMOGRAPHIC_FEATURES, PRODUCT_FEATURES
from uptake.operators.profiling import RAW_KEYS, RAW_TABLES, RELATIONSHIPS
from uptake.operators.quality import ACCEPTED_VALUES_CHECKS, NOT_NULL_CHECKS, UNIQUE_CHECKS

_YYMMDD = (
    "CASE WHEN length(CAST({c} AS VARCHAR)) <= 6 "
    "THEN CAST(try_strptime(lpad(CAST({c} AS VARCHAR), 6, '0'), '%y%m%d') AS DATE) END"
)


def yymmdd_sql(c: str) -> str:
    return _YYMMDD.format(c=c)



def transaction_aggregates_sql(where: str = "TRUE") -> str:
    """SQL of the behavioural features over transactions satisfying `where`."""
    return f"""
WITH t AS (SELECT * FROM int_account_transactions WHERE {where}),
ends AS (SELECT max(trans_date) AS dataset_end FROM t),
acc AS (
    SELECT account_id, max(trans_date) AS last_date, any_value(opened_date) AS opened_date
    FROM t WHERE account_id IS NOT NULL GROUP BY account_id
),
agg AS (
    SELECT t.account_id,
           count(*) AS n,
           count(amount) AS n_amount,
           sum(CAST(amount AS DECIMAL(18,2))) AS s_amount,
           sum(CASE WHEN trans_type = 'PRIJEM' THEN CAST(amount AS DECIMAL(18,2)) END) AS s_credit,
           sum(CASE WHEN trans_type IN ('VYDAJ', 'VYBER') THEN CAST(amount AS DECIMAL(18,2)) END) AS s_debit,
           count(balance) AS n_balance,
           sum(CAST(balance AS DECIMAL(18,2))) AS s_balance,
           sum(CAST(balance AS DECIMAL(18,2)) * CAST(balance AS DECIMAL(18,2))) AS s_balance2,
           min(balance) AS min_balance,
           sum(CASE WHEN trans_date BETWEEN acc.last_date - INTERVAL 90 DAY AND acc.last_date
                    THEN CAST(amount AS DECIMAL(18,2)) END) AS s_recent,
           count(CASE WHEN trans_date BETWEEN acc.last_date - INTERVAL 90 DAY AND acc.last_date
                      THEN amount END) AS n_recent,
           sum(CASE WHEN trans_date >= acc.last_date - INTERVAL 180 DAY
                     AND trans_date < acc.last_date - INTERVAL 90 DAY
                    THEN CAST(amount AS DECIMAL(18,2)) END) AS s_prior,
           count(CASE WHEN trans_date >= acc.last_date - INTERVAL 180 DAY
                       AND trans_date < acc.last_date - INTERVAL 90 DAY
                      THEN amount END) AS n_prior
    FROM t JOIN acc ON t.account_id = acc.account_id
    GROUP BY t.account_id
),
f AS (
    SELECT agg.account_id, agg.n, acc.last_date, acc.opened_date, ends.dataset_end,
           CASE WHEN n_amount > 0 THEN CAST(s_amount AS DOUBLE) / n_amount END AS mean_amount,
           coalesce(CAST(s_credit AS DOUBLE), 0.0) AS credit,
           coalesce(CAST(s_debit AS DOUBLE), 0.0) AS debit,
           CASE WHEN n_balance > 0 THEN CAST(s_balance AS DOUBLE) / n_balance END AS avg_balance,
           CASE WHEN n_balance > 1 THEN sqrt(greatest(
                (CAST(s_balance2 AS DOUBLE) - CAST(s_balance AS DOUBLE) * CAST(s_balance AS DOUBLE) / n_balance)
                / (n_balance - 1.0), 0.0)) END AS volatility,
           min_balance,
           CASE WHEN n_recent > 0 THEN CAST(s_recent AS DOUBLE) / n_recent END AS recent_mean,
           CASE WHEN n_prior > 0 THEN CAST(s_prior AS DOUBLE) / n_prior END AS prior_mean,
           12 * (year(acc.last_date) - year(acc.opened_date))
              + (month(acc.last_date) - month(acc.opened_date)) AS months
    FROM agg JOIN acc ON agg.account_id = acc.account_id CROSS JOIN ends
)
SELECT account_id,
       CAST(n AS BIGINT) AS total_transaction_count,
       CAST(date_diff('day', opened_date, last_date) AS BIGINT) AS account_age_days,
       CASE WHEN months <> 0 THEN n / CAST(months AS DOUBLE) END AS avg_monthly_transaction_count,
       mean_amount AS avg_transaction_amount,
       credit AS total_credit_amount,
       debit AS total_debit_amount,
       CASE WHEN debit <> 0 THEN credit / debit END AS credit_debit_ratio,
       avg_balance,
       volatility AS balance_volatility,
       min_balance AS min_balance_ever,
       CAST(date_diff('day', last_date, dataset_end) AS BIGINT) AS days_since_last_transaction,
       CASE WHEN prior_mean <> 0 THEN recent_mean / prior_mean END AS transaction_trend
FROM f
"""


FEAT_TRANSACTION_AGGREGATES_SQL = transaction_aggregates_sql()


TRANSACTION_FEATURES_AS_OF_QUERY_SQL = (
    f"SELECT DATE '1997-12-31' AS as_of, * FROM ("
    + transaction_aggregates_sql("trans_date <= DATE '1997-12-31'")
    + ")"
)

MART_LOAN_PROPENSITY_SQL = f"""
SELECT f.account_id, {', '.join('f.' + c for c in TRANSACTION_FEATURES)},
       {', '.join('d.' + c for c in DEMOGRAPHIC_FEATURES)},
       {', '.join('p.' + c for c in PRODUCT_FEATURES)},
       CASE WHEN f.account_id IN (SELECT account_id FROM stg_loans WHERE loan_status IN ('A', 'C'))
            THEN 1 ELSE 0 END AS adopted_credit_product
FROM feat_transaction_aggregates f
JOIN stg_accounts a ON f.account_id = a.account_id
LEFT JOIN feat_account_demographics d ON f.account_id = d.account_id
LEFT JOIN feat_account_products p ON f.account_id = p.account_id
WHERE f.account_id NOT IN (
    SELECT account_id FROM stg_loans WHERE loan_status IN ('B', 'D') AND account_id IS NOT NULL
)
"""

FUNNEL_FLAGS_SQL = """
SELECT a.account_id, a.opened_date,
       coalesce(e.n >= 3, FALSE) AS active,
       coalesce(e.n >= 3, FALSE) AND NOT coalesce(l.bad, FALSE) AS eligible,
       coalesce(l.good, FALSE) AS adopted
FROM stg_accounts a
LEFT JOIN (
    SELECT t.account_id, count(*) AS n
    FROM stg_transactions t JOIN stg_accounts a2 ON t.account_id = a2.account_id
    WHERE t.trans_date <= a2.opened_date + INTERVAL 90 DAY
    GROUP BY t.account_id
) e ON a.account_id = e.account_id
LEFT JOIN (
    SELECT account_id, bool_or(loan_status IN ('A', 'C')) AS good,
           bool_or(loan_status IN ('B', 'D')) AS bad
    FROM stg_loans GROUP BY account_id
) l ON a.account_id = l.account_id
"""

MART_FUNNEL_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS accounts_opened,
       CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active_accounts,
       CAST(count(*) FILTER (WHERE eligible) AS BIGINT) AS eligible_accounts,
       CAST(count(*) FILTER (WHERE adopted) AS BIGINT) AS adopted_accounts
FROM ({FUNNEL_FLAGS_SQL})
"""

FUNNEL_BY_OPEN_COHORT_SQL = f"""
SELECT CAST(year(opened_date) AS INTEGER) AS cohort_year,
       CAST(count(*) AS BIGINT) AS accounts_opened,
       CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active_accounts,
       CAST(count(*) FILTER (WHERE eligible) AS BIGINT) AS eligible_accounts,
       CAST(count(*) FILTER (WHERE adopted) AS BIGINT) AS adopted_accounts
FROM ({FUNNEL_FLAGS_SQL})
GROUP BY 1
"""


RELATIONSHIPS_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS child, CAST({col} AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS occurrences "
    f"FROM (SELECT DISTINCT * FROM {c}) WHERE {col} IS NOT NULL "
    f"AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL) GROUP BY {col}"
    for c, col, p, k in RELATIONSHIPS
)

RAW_DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT)
           AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT {RAW_KEYS[t]} FROM (SELECT DISTINCT * FROM {t})
             WHERE {RAW_KEYS[t]} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys"""
    for t in RAW_TABLES
)

VALIDATE_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT trans_id, account_id, amount, type, {yymmdd_sql('date')} AS trans_date FROM trans),
a AS (SELECT DISTINCT account_id, {yymmdd_sql('date')} AS opened_date FROM account),
j AS (SELECT t.*, a.opened_date, a.account_id IS NOT NULL AS known
      FROM t LEFT JOIN a ON t.account_id = a.account_id)
SELECT trans_id, 'null_account' AS reason FROM j WHERE account_id IS NULL
UNION ALL SELECT trans_id, 'unknown_account' FROM j WHERE account_id IS NOT NULL AND NOT known
UNION ALL SELECT trans_id, 'null_amount' FROM j WHERE amount IS NULL
UNION ALL SELECT trans_id, 'bad_date' FROM j WHERE trans_date IS NULL
UNION ALL SELECT trans_id, 'bad_type' FROM j WHERE type IS NULL OR type NOT IN ('PRIJEM', 'VYDAJ', 'VYBER')
UNION ALL SELECT trans_id, 'before_opening' FROM j WHERE known AND trans_date < opened_date
"""

_NOT_NULL_BODY = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {m}"
    for m, c in NOT_NULL_CHECKS
)

_UNIQUE_BODY = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS BIGINT) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in UNIQUE_CHECKS
)

_ACCEPTED_VALUES_BODY = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {m} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for m, c, vals in ACCEPTED_VALUES_CHECKS
)

_LABEL_IS_BINARY_BODY = """SELECT account_id FROM mart_loan_propensity
WHERE adopted_credit_product IS NULL OR adopted_credit_product NOT IN (0, 1)"""

_NO_BAD_LOANS_BODY = """SELECT DISTINCT m.account_id, l.loan_id
FROM mart_loan_propensity m JOIN loan l ON m.account_id = l.account_id
WHERE l.status IN ('B', 'D')"""

NOT_NULL_VIOLATIONS_SQL = _NOT_NULL_BODY
UNIQUE_VIOLATIONS_SQL = _UNIQUE_BODY
ACCEPTED_VALUES_VIOLATIONS_SQL = _ACCEPTED_VALUES_BODY
LABEL_IS_BINARY_SQL = _LABEL_IS_BINARY_BODY
NO_BAD_LOANS_IN_MART_SQL = _NO_BAD_LOANS_BODY

DATA_QUALITY_REPORT_SQL = f"""WITH nn AS ({_NOT_NULL_BODY}),
uq AS ({_UNIQUE_BODY}),
av AS ({_ACCEPTED_VALUES_BODY}),
declared(check_type, model, column_name) AS (VALUES
  {', '.join(f"('unique', '{m}', '{c}')" for m, c in UNIQUE_CHECKS)},
  {', '.join(f"('accepted_values', '{m}', '{c}')" for m, c, _ in ACCEPTED_VALUES_CHECKS)}
),
counted AS (
  SELECT 'not_null' AS check_type, model, column_name, failures FROM nn
  UNION ALL
  SELECT d.check_type, d.model, d.column_name,
         CAST((SELECT count(*) FROM uq WHERE uq.model = d.model AND uq.column_name = d.column_name)
            + (SELECT count(*) FROM av WHERE av.model = d.model AND av.column_name = d.column_name) AS BIGINT)
  FROM declared d
  UNION ALL
  SELECT 'label_is_binary', 'mart_loan_propensity', 'adopted_credit_product',
         CAST(count(*) AS BIGINT) FROM ({_LABEL_IS_BINARY_BODY})
  UNION ALL
  SELECT 'no_bad_loans', 'mart_loan_propensity', 'account_id',
         CAST(count(*) AS BIGINT) FROM ({_NO_BAD_LOANS_BODY})
)
SELECT check_type, model, column_name, failures, failures = 0 AS passed FROM counted"""

ADOPTION_BY_DISTRICT_SQL = f"""SELECT a.district_id, d.district_name, d.region, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE m.adopted_credit_product = 1) AS BIGINT) AS adopters,
       count(*) FILTER (WHERE m.adopted_credit_product = 1) / count(*) AS adoption_rate,
       avg(m.avg_monthly_transaction_count) AS mean_monthly_transactions
FROM mart_loan_propensity m
LEFT JOIN stg_accounts a ON m.account_id = a.account_id
LEFT JOIN stg_districts d ON a.district_id = d.district_id
GROUP BY a.district_id, d.district_name, d.region"""

MONTHLY_ACCOUNT_ACTIVITY_SQL = f"""SELECT account_id, CAST(date_trunc('month', trans_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS transactions,
       coalesce(CAST(sum(CASE WHEN trans_type = 'PRIJEM' THEN CAST(amount AS DECIMAL(18,2)) END) AS DOUBLE), 0.0)
           AS credit_amount,
       coalesce(CAST(sum(CASE WHEN trans_type IN ('VYDAJ', 'VYBER') THEN CAST(amount AS DECIMAL(18,2)) END) AS DOUBLE), 0.0)
           AS debit_amount,
       arg_max_null(balance, (trans_date, trans_id)) AS closing_balance
FROM stg_transactions
WHERE account_id IS NOT NULL AND trans_date IS NOT NULL
GROUP BY 1, 2"""

_SPLIT_CTES = f"""split_rank AS (
    SELECT account_id, adopted_credit_product AS label,
           row_number() OVER (PARTITION BY adopted_credit_product
                              ORDER BY md5('42:' || CAST(account_id AS VARCHAR)), account_id) - 1 AS pos,
           count(*) OVER (PARTITION BY adopted_credit_product) AS n
    FROM mart_loan_propensity
),
splits AS (
    SELECT account_id, label,
           CASE WHEN pos < ceil(0.2 * n) THEN 'test'
                WHEN pos < ceil(0.2 * n) + ceil(0.25 * (n - ceil(0.2 * n))) THEN 'calibration'
                ELSE 'train' END AS split
    FROM split_rank
),
medians AS (
    SELECT {', '.join(f'median(CAST({c} AS DOUBLE)) AS {c}' for c in NUMERIC_FEATURES)} FROM mart_loan_propensity
),
filled AS (
    SELECT m.account_id, m.adopted_credit_product,
           {', '.join(f'coalesce(CAST(m.{c} AS DOUBLE), md.{c}) AS {c}' for c in NUMERIC_FEATURES)},
           {', '.join(f'm.{c}' for c in CATEGORICAL_FEATURES)},
           {', '.join(f'CAST(m.{c} AS DOUBLE) AS {c}' for c in BINARY_FEATURES)}
    FROM mart_loan_propensity m CROSS JOIN medians md
),
train AS (SELECT f.* FROM filled f JOIN splits s ON f.account_id = s.account_id WHERE s.split = 'train')"""

IMPUTE_MEDIAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, median(CAST({c} AS DOUBLE)) AS median FROM mart_loan_propensity"
    for c in NUMERIC_FEATURES
)

STRATIFIED_SPLIT_SQL = f"WITH {_SPLIT_CTES}\nSELECT account_id, split FROM splits"

LABEL_PROFILE_SQL = f"""WITH {_SPLIT_CTES},
names(split) AS (VALUES ('train'), ('calibration'), ('test')),
per AS (
    SELECT 'all' AS split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives FROM splits
    UNION ALL
    SELECT n.split, count(s.account_id), count(*) FILTER (WHERE s.label = 1)
    FROM names n LEFT JOIN splits s ON n.split = s.split GROUP BY n.split
)
SELECT split, CAST(rows AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives,
       CASE WHEN rows > 0 THEN positives / rows END AS positive_rate
FROM per"""

CLASS_WEIGHTS_SQL = f"""WITH {_SPLIT_CTES},
c AS (SELECT label, count(*) AS rows FROM splits WHERE split = 'train' GROUP BY label),
t AS (SELECT sum(rows) AS n, sum(rows) FILTER (WHERE label = 0) AS n0, sum(rows) FILTER (WHERE label = 1) AS n1 FROM c)
SELECT CAST(label AS INTEGER) AS label, CAST(rows AS BIGINT) AS rows, n / (2.0 * rows) AS balanced_weight,
       CASE WHEN label = 1 THEN CAST(n0 AS DOUBLE) / n1 ELSE 1.0 END AS boosted_weight
FROM c CROSS JOIN t"""

STANDARDIZE_SQL = f"WITH {_SPLIT_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, "
    f"CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM train"
    for c in SCALED_FEATURES
)

ONE_HOT_SQL = f"WITH {_SPLIT_CTES},\nlevels AS (" + "\nUNION\n".join(
    f"SELECT DISTINCT '{c}' AS feature, CAST({c} AS VARCHAR) AS level FROM train" for c in CATEGORICAL_FEATURES
) + """)
SELECT feature, level,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY level ASC NULLS LAST) - 1 AS INTEGER) AS position
FROM levels"""


def _code_sql(c: str) -> str:
    return (
        f"CASE WHEN m.{c} IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY m.{c} IS NULL ORDER BY m.{c}) - 1 "
        f"AS DOUBLE) END"
    )


FEATURE_MATRIX_SQL = f"""WITH {_SPLIT_CTES}
SELECT m.account_id, CAST(m.adopted_credit_product AS INTEGER) AS label,
       [{', '.join([f'coalesce(CAST(m.{c} AS DOUBLE), md.{c})' for c in NUMERIC_FEATURES]
                   + [_code_sql(c) for c in CATEGORICAL_FEATURES]
                   + [f'CAST(m.{c} AS DOUBLE)' for c in BINARY_FEATURES])}] AS features
FROM mart_loan_propensity m CROSS JOIN medians md"""

FUNNEL_CONVERSION_SQL = f"""WITH f AS (SELECT * FROM mart_funnel),
stages AS (
    SELECT 1 AS stage_order, 'Accounts opened' AS stage, accounts_opened AS count, '' AS suffix FROM f
    UNION ALL SELECT 2, 'Active accounts', active_accounts, ' of opened' FROM f
    UNION ALL SELECT 3, 'Eligible accounts', eligible_accounts, ' of active' FROM f
    UNION ALL SELECT 4, 'Adopted credit product', adopted_accounts, ' of eligible' FROM f
),
shared AS (
    SELECT *, CASE WHEN lag(count) OVER (ORDER BY stage_order) > 0
                   THEN count / lag(count) OVER (ORDER BY stage_order) END AS share
    FROM stages
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(count AS BIGINT) AS count, share,
       CASE WHEN stage_order = 1 THEN '—'
            WHEN share IS NOT NULL THEN printf('%.1f%%', 100 * share) || suffix END AS conversion
FROM shared"""



_DISTINCT_DATED = f"""
    SELECT DISTINCT trans_id, account_id, type, amount, balance, {yymmdd_sql('date')} AS trans_date FROM trans
"""

STREAM_DAILY_CASH_FLOW_SQL = f"""
SELECT trans_date, CAST(count(*) AS BIGINT) AS postings,
       coalesce(CAST(sum(CASE WHEN type = 'PRIJEM' THEN CAST(amount AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS credit_amount,
       coalesce(CAST(sum(CASE WHEN type IN ('VYDAJ', 'VYBER') THEN CAST(amount AS DECIMAL(18,2)) END) AS DOUBLE), 0.0)
           AS debit_amount,
       CAST(count(*) FILTER (WHERE type = 'VYBER') AS BIGINT) AS cash_withdrawals
FROM ({_DISTINCT_DATED}) WHERE trans_date IS NOT NULL
GROUP BY trans_date
"""

STREAM_LATEST_BALANCE_SQL = f"""
SELECT account_id, max(trans_date) AS last_trans_date, arg_max_null(balance, (trans_date, trans_id)) AS balance,
       CAST(count(*) AS BIGINT) AS postings
FROM ({_DISTINCT_DATED}) WHERE account_id IS NOT NULL AND trans_date IS NOT NULL
GROUP BY account_id
"""
