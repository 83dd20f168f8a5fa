-- Rule violations in the latest raw inputs, per dataset and rule.
WITH c AS (SELECT CustomerID, CustomerName, CustomerLocation FROM borrower_snapshots WHERE load_date = DATE '2024-06-04'),
l AS (SELECT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04'),
p AS (SELECT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00'),
cr AS (SELECT *, count(*) AS n FROM c GROUP BY ALL), lr AS (SELECT *, count(*) AS n FROM l GROUP BY ALL), pr AS (SELECT *, count(*) AS n FROM p GROUP BY ALL),
ck AS (SELECT CustomerID, count(*) AS recs, sum(n) AS n FROM cr WHERE CustomerID IS NOT NULL GROUP BY ALL),
lk AS (SELECT LoanID, count(*) AS recs, sum(n) AS n FROM lr WHERE LoanID IS NOT NULL GROUP BY ALL)
SELECT 'customers' AS dataset, 'duplicate_row' AS rule, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations FROM cr
UNION ALL SELECT 'customers', 'null_key', count(*) FROM c WHERE CustomerID IS NULL
UNION ALL SELECT 'customers', 'repeated_key', CAST(coalesce(sum(n) FILTER (WHERE recs >= 2), 0) AS BIGINT) FROM ck
UNION ALL SELECT 'loans', 'duplicate_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM lr
UNION ALL SELECT 'loans', 'null_key', count(*) FROM l WHERE LoanID IS NULL
UNION ALL SELECT 'loans', 'repeated_key', CAST(coalesce(sum(n) FILTER (WHERE recs >= 2), 0) AS BIGINT) FROM lk
UNION ALL SELECT 'loans', 'orphan_loan', count(*) FROM l WHERE BorrowerID IS NULL OR BorrowerID NOT IN (SELECT CustomerID FROM c WHERE CustomerID IS NOT NULL)
UNION ALL SELECT 'loans', 'bad_date', count(*) FROM l WHERE CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END IS NULL
UNION ALL SELECT 'repayments', 'duplicate_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM pr
UNION ALL SELECT 'repayments', 'null_key', count(*) FROM p WHERE LoanID IS NULL
UNION ALL SELECT 'repayments', 'orphan_payment', count(*) FROM p WHERE LoanID IS NULL OR LoanID NOT IN (SELECT LoanID FROM l WHERE LoanID IS NOT NULL)
UNION ALL SELECT 'repayments', 'blank_reference', count(*) FROM p WHERE PaymentReferenceNumber = ''
UNION ALL SELECT 'repayments', 'bad_date', count(*) FROM p WHERE CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END IS NULL
