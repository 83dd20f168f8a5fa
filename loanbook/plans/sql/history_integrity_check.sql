-- Stored history rows breaking each versioning rule.
WITH k AS (SELECT LoanID, BorrowerID, count(*) AS n, count(*) FILTER (WHERE ActiveInd = 'Y') AS y FROM loan_history GROUP BY ALL)
SELECT 'multiple_active' AS rule, CAST(coalesce(sum(y) FILTER (WHERE y >= 2), 0) AS BIGINT) AS violations FROM k
UNION ALL SELECT 'closed_without_end', count(*) FROM loan_history WHERE ActiveInd = 'N' AND EndDate IS NULL
UNION ALL SELECT 'bad_flag', count(*) FROM loan_history WHERE ActiveInd IS NULL OR ActiveInd NOT IN ('Y', 'N')
UNION ALL SELECT 'null_key', count(*) FROM loan_history WHERE LoanID IS NULL OR BorrowerID IS NULL
UNION ALL SELECT 'no_active', CAST(coalesce(sum(n) FILTER (WHERE y = 0), 0) AS BIGINT) FROM k
