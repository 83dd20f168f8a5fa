-- Instalment months without any positive payment, per loan of load 2024-06-04. Instalments end with the
-- loan's term; a closed loan owes nothing after the month of its last payment.
WITH loans AS (
  SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType,
         MonthlyPaymentDay, OriginationDate
  FROM loan_snapshots WHERE load_date = DATE '2024-06-04'),
pay AS (
  SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
  FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00'),
paid AS (
  SELECT DISTINCT LoanID, CAST(date_trunc('month', try_strptime(PaymentDate, '%Y-%m-%d')) AS DATE) AS month
  FROM pay WHERE regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(PaymentDate, '%Y-%m-%d') IS NOT NULL
    AND PaymentAmount > 0),
recs AS (
  SELECT DISTINCT LoanID, BorrowerID, LoanStatus, OriginationDate,
    CAST(date_trunc('month', try_strptime(OriginationDate, '%Y-%m-%d')) + INTERVAL 1 MONTH AS DATE) AS first_due,
    least(DATE '2024-05-01', CAST(date_trunc('month', try_strptime(OriginationDate, '%Y-%m-%d')) + to_months(CAST(12 * LoanTerm AS INTEGER)) AS DATE)) AS last_due
  FROM loans WHERE LoanID IS NOT NULL AND regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(OriginationDate, '%Y-%m-%d') IS NOT NULL),
counted AS (
  SELECT r.*,
    (SELECT count(*) FROM paid p WHERE p.LoanID = r.LoanID AND p.month BETWEEN r.first_due AND r.last_due) AS n_paid,
    (SELECT max(month) FROM paid p WHERE p.LoanID = r.LoanID) AS last_paid
  FROM recs r),
owed AS (
  SELECT *, CASE WHEN LoanStatus = 'Closed' AND last_paid IS NULL THEN 0
                 WHEN LoanStatus = 'Closed' THEN greatest(date_diff('month', first_due, least(last_due, last_paid)) + 1, 0)
                 ELSE greatest(date_diff('month', first_due, last_due) + 1, 0) END AS n_owed
  FROM counted)
SELECT LoanID, BorrowerID, LoanStatus, OriginationDate,
  CAST(n_owed AS INTEGER) AS expected_months, CAST(n_paid AS INTEGER) AS paid_months, CAST(n_owed - n_paid AS INTEGER) AS missed_months
FROM owed
