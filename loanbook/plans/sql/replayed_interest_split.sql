-- Each loan's payment days replayed in order: daily interest on the balance left, then the payment.
WITH RECURSIVE loans AS (
  SELECT LoanID, any_value(LoanAmount) AS amount, any_value(InterestRate) AS rate,
    any_value(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END) AS origin
  FROM (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
        FROM loan_snapshots WHERE load_date = DATE '2024-06-04' AND LoanID IS NOT NULL)
  GROUP BY LoanID HAVING count(*) = 1),
pays AS (
  SELECT LoanID, try_strptime(PaymentDate, '%Y-%m-%d')::DATE AS d, sum(CAST(PaymentAmount AS DECIMAL(18,2)))::DOUBLE AS paid, sum(CAST(InterestPayment AS DECIMAL(18,2)))::DOUBLE AS recorded
  FROM (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
        FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00')
  WHERE regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND PaymentAmount IS NOT NULL GROUP BY ALL),
days AS (
  SELECT LoanID, amount, rate, d, paid, recorded, row_number() OVER w AS n, date_diff('day', lag(d, 1, origin) OVER w, d) AS passed
  FROM loans JOIN pays USING (LoanID) WHERE amount IS NOT NULL AND rate IS NOT NULL AND d >= origin WINDOW w AS (PARTITION BY LoanID ORDER BY d)),
replay AS (
  SELECT LoanID, 0::BIGINT AS n, NULL::DATE AS d, 0::DOUBLE AS paid, 0::DOUBLE AS due, NULL::DOUBLE AS recorded, amount::DOUBLE AS balance FROM days WHERE n = 1
  UNION ALL
  SELECT x.LoanID, x.n, x.d, x.paid, greatest(r.balance, 0) * x.rate / 100 * x.passed / 365, x.recorded,
    r.balance + greatest(r.balance, 0) * x.rate / 100 * x.passed / 365 - x.paid
  FROM replay r JOIN days x ON x.LoanID = r.LoanID AND x.n = r.n + 1)
SELECT LoanID, d AS PaymentDate, paid, due AS interest_due, recorded AS interest_recorded, balance AS balance_after FROM replay WHERE n > 0
