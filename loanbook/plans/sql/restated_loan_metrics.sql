-- Loan metrics as each load saw them and with the payments that were made before the load but landed after it.
WITH loads AS (SELECT CAST(unnest(range(DATE '2024-06-01', DATE '2024-06-05', INTERVAL 1 DAY)) AS DATE) AS load_date),
loans AS (
  SELECT load_date, LoanID, any_value(LoanAmount) AS lent, any_value(MonthlyPaymentDay) AS due_day, CAST(any_value(EMIAmount) AS DECIMAL(18,2)) AS emi
  FROM (SELECT DISTINCT load_date, BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
        FROM loan_snapshots WHERE LoanID IS NOT NULL)
  WHERE load_date IN (SELECT load_date FROM loads) GROUP BY load_date, LoanID HAVING count(*) = 1),
records AS (
  SELECT *, CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d
  FROM repayment_records),
seen AS (
  SELECT DISTINCT l.load_date, v.view, r.LoanID, r.PaymentDate, r.PaymentAmount, r.PrincipalPayment, r.InterestPayment, r.PaymentReferenceNumber, r.d
  FROM records r CROSS JOIN loads l CROSS JOIN (VALUES ('reported'), ('restated')) v(view)
  WHERE r.landed_at < CAST(l.load_date AS TIMESTAMP) AT TIME ZONE 'UTC' OR (v.view = 'restated' AND r.d < l.load_date)),
days AS (
  SELECT load_date, view, LoanID, d, sum(CAST(PaymentAmount AS DECIMAL(18,2))) AS total, sum(CAST(PrincipalPayment AS DECIMAL(18,2))) AS principal, count(*) AS n
  FROM seen GROUP BY ALL),
metrics AS (
  SELECT l.load_date, l.LoanID, v.view, CAST(any_value(l.lent) - sum(p.principal) AS DOUBLE) AS balance,
    CAST(sum(CASE WHEN day(p.d) > l.due_day THEN (day(p.d) - l.due_day) * p.n END) AS BIGINT) AS late_days, any_value(l.emi) AS emi,
    nullif(count(CASE WHEN p.d IS NOT NULL AND p.total > 0 AND p.total < l.emi THEN 1 END), 0) AS partial_days
  FROM loans l CROSS JOIN (VALUES ('reported'), ('restated')) v(view)
  LEFT JOIN days p ON p.load_date = l.load_date AND p.LoanID = l.LoanID AND p.view = v.view
  GROUP BY l.load_date, l.LoanID, v.view)
SELECT a.load_date, a.LoanID, a.balance AS reported_balance, b.balance AS restated_balance,
  a.late_days AS reported_late_days, b.late_days AS restated_late_days,
  CAST(a.emi * 0.025 * a.late_days AS DOUBLE) AS reported_penalty, CAST(b.emi * 0.025 * b.late_days AS DOUBLE) AS restated_penalty,
  a.partial_days AS reported_partial_days, b.partial_days AS restated_partial_days
FROM metrics a JOIN metrics b ON b.load_date = a.load_date AND b.LoanID = a.LoanID AND a.view = 'reported' AND b.view = 'restated'
WHERE a.balance IS DISTINCT FROM b.balance OR a.late_days IS DISTINCT FROM b.late_days OR a.partial_days IS DISTINCT FROM b.partial_days
