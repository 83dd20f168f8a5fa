-- Per origination month and month since, up to May 2024: principal repaid so far and loans ever paid late.
WITH loans AS (
  SELECT LoanID, any_value(LoanAmount) AS lent, any_value(MonthlyPaymentDay) AS due_day,
    any_value(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(date_trunc('month', try_strptime(OriginationDate, '%Y-%m-%d')) AS DATE) END) AS vintage
  FROM (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
        FROM loan_snapshots WHERE load_date = DATE '2024-06-04' AND LoanID IS NOT NULL)
  GROUP BY LoanID HAVING count(*) = 1),
pays AS (
  SELECT p.*, l.vintage, l.due_day, try_strptime(PaymentDate, '%Y-%m-%d')::DATE AS d
  FROM (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
        FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00') p JOIN loans l ON l.LoanID = p.LoanID
  WHERE regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
vintages AS (SELECT vintage, count(*) AS loans, sum(lent) AS amount FROM loans WHERE vintage IS NOT NULL GROUP BY vintage),
months AS (SELECT *, unnest(range(0, date_diff('month', vintage, DATE '2024-05-01') + 1)) AS age FROM vintages),
curves AS (
  SELECT m.vintage, m.age, m.loans, m.amount,
    coalesce(sum(CAST(p.PrincipalPayment AS DECIMAL(18,2))), 0) AS repaid,
    count(DISTINCT CASE WHEN day(p.d) > p.due_day THEN p.LoanID END) AS late_loans
  FROM months m LEFT JOIN pays p ON p.vintage = m.vintage AND p.d < m.vintage + to_months(CAST(m.age + 1 AS INTEGER))
  GROUP BY ALL)
SELECT vintage, CAST(age AS INTEGER) AS month_on_book, loans, CAST(amount AS BIGINT) AS amount, CAST(repaid AS DOUBLE) AS principal_repaid,
  late_loans, CAST(repaid AS DOUBLE) / nullif(CAST(amount AS DOUBLE), 0) AS repaid_share
FROM curves
