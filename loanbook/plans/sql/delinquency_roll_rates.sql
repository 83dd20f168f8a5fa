-- Loans moving between days-past-due buckets from each month's end to the next, up to May 2024.
WITH loans AS (
  SELECT LoanID, any_value(EMIAmount) AS emi, any_value(LoanTerm) AS term, any_value(LoanStatus) AS status, any_value(MonthlyPaymentDay) AS due_day,
    any_value(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END) AS origin
  FROM (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
        FROM loan_snapshots WHERE load_date = DATE '2024-06-04' AND LoanID IS NOT NULL)
  GROUP BY LoanID HAVING count(*) = 1),
pays AS (
  SELECT LoanID, try_strptime(PaymentDate, '%Y-%m-%d')::DATE AS d, CAST(PaymentAmount AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
        FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00')
  WHERE regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND PaymentAmount IS NOT NULL),
totals AS (
  SELECT LoanID, d, sum(sum(amount)) OVER (PARTITION BY LoanID ORDER BY d) AS total FROM pays WHERE d < DATE '2024-06-04' GROUP BY LoanID, d),
months AS (
  SELECT *, CAST(date_trunc('month', origin) + to_months(CAST(k AS INTEGER)) AS DATE) AS m
  FROM (SELECT *, unnest(range(1, term * 12 + 1)) AS k FROM loans
        WHERE origin IS NOT NULL AND emi > 0 AND due_day BETWEEN 1 AND 31 AND status IS DISTINCT FROM 'Closed')),
due AS (SELECT *, m + CAST(least(due_day, day(last_day(m))) - 1 AS INTEGER) AS due_date FROM months),
settled AS (
  SELECT due.LoanID, due.k, min(due.due_date) AS due_date, min(t.d) AS settled_on
  FROM due LEFT JOIN totals t ON t.LoanID = due.LoanID AND t.total >= due.k * CAST(due.emi AS DECIMAL(18,2))
  WHERE due.due_date < DATE '2024-06-04' GROUP BY due.LoanID, due.k),
ends AS (
  SELECT LoanID, m, last_day(m) AS e FROM (
    SELECT LoanID, CAST(unnest(generate_series(date_trunc('month', min(due_date)), TIMESTAMP '2024-05-01', INTERVAL 1 MONTH)) AS DATE) AS m FROM settled GROUP BY LoanID)),
late AS (
  SELECT ends.LoanID, m, date_diff('day', min(s.due_date), e) AS days
  FROM ends LEFT JOIN settled s ON s.LoanID = ends.LoanID AND s.due_date <= e AND (s.settled_on IS NULL OR s.settled_on > e) GROUP BY ends.LoanID, m, e),
buckets AS (SELECT LoanID, m, CASE WHEN days IS NULL THEN 'current' WHEN days < 30 THEN '0-29' WHEN days < 60 THEN '30-59' WHEN days < 90 THEN '60-89' ELSE '90+' END AS bucket FROM late)
SELECT n.m AS month, o.bucket AS from_bucket, n.bucket AS to_bucket, count(*) AS loans, count(*) / sum(count(*)) OVER (PARTITION BY n.m, o.bucket) AS share
FROM buckets n JOIN buckets o ON o.LoanID = n.LoanID AND o.m = n.m - INTERVAL 1 MONTH GROUP BY n.m, o.bucket, n.bucket
