-- Per loan and month on book up to May 2024: opening and closing balance, payments, late days and penalty.
WITH loans AS (
  SELECT LoanID, any_value(LoanAmount) AS lent, any_value(EMIAmount) AS emi, any_value(MonthlyPaymentDay) AS due_day,
    any_value(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END) AS origin
  FROM (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
        FROM loan_snapshots WHERE load_date = DATE '2024-06-04' AND LoanID IS NOT NULL)
  GROUP BY LoanID HAVING count(*) = 1),
pays AS (
  SELECT *, try_strptime(PaymentDate, '%Y-%m-%d')::DATE AS d
  FROM (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
        FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00')
  WHERE regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
months AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('month', origin), TIMESTAMP '2024-05-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM loans WHERE lent IS NOT NULL AND origin < DATE '2024-06-01'),
sums AS (
  SELECT m.LoanID, m.month, m.lent, m.emi,
    coalesce(sum(CAST(PaymentAmount AS DECIMAL(18,2))), 0) AS amount, coalesce(sum(CAST(PrincipalPayment AS DECIMAL(18,2))), 0) AS principal,
    coalesce(sum(CAST(InterestPayment AS DECIMAL(18,2))), 0) AS interest, CAST(coalesce(sum(greatest(day(d) - due_day, 0)), 0) AS BIGINT) AS late_days
  FROM months m LEFT JOIN pays p ON p.LoanID = m.LoanID AND p.d IS NOT NULL AND greatest(date_trunc('month', d), date_trunc('month', m.origin)) = m.month
  GROUP BY m.LoanID, m.month, m.lent, m.emi),
closed AS (SELECT *, lent - sum(principal) OVER (PARTITION BY LoanID ORDER BY month) AS closing FROM sums)
SELECT LoanID, month, CAST(closing + principal AS DOUBLE) AS opening_balance, CAST(amount AS DOUBLE) AS amount, CAST(principal AS DOUBLE) AS principal,
  CAST(interest AS DOUBLE) AS interest, late_days, CAST(CAST(emi AS DECIMAL(18,2)) * late_days * 0.025 AS DOUBLE) AS penalty, CAST(closing AS DOUBLE) AS closing_balance
FROM closed
