-- Share of loans not yet paid late by months since origination; loans never late leave at their last payment.
WITH loans AS (
  SELECT LoanID, any_value(LoanType) AS LoanType, any_value(MonthlyPaymentDay) AS due_day,
    any_value(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END) AS origin
  FROM (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
        FROM loan_snapshots WHERE load_date = DATE '2024-06-04' AND LoanID IS NOT NULL)
  GROUP BY LoanID HAVING count(*) = 1),
pays AS (
  SELECT DISTINCT LoanID, try_strptime(PaymentDate, '%Y-%m-%d')::DATE AS d FROM repayment_records
  WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00' AND regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
aged AS (
  SELECT LoanID, LoanType, date_diff('month', origin, d) AS age, day(d) > due_day AS late
  FROM loans JOIN pays USING (LoanID) WHERE due_day IS NOT NULL AND d >= origin),
seen AS (
  SELECT LoanID, LoanType, coalesce(min(age) FILTER (late), max(age)) AS ended, bool_or(late) AS late FROM aged GROUP BY ALL),
ages AS (SELECT LoanType, unnest(range(max(ended) + 1)) AS age FROM seen GROUP BY LoanType),
counts AS (
  SELECT a.LoanType, a.age, count(*) FILTER (s.ended >= a.age) AS at_risk, count(*) FILTER (s.ended = a.age AND s.late) AS first_late
  FROM ages a JOIN seen s ON s.LoanType IS NOT DISTINCT FROM a.LoanType GROUP BY ALL)
SELECT LoanType, CAST(age AS INTEGER) AS age, at_risk, first_late,
  product(1 - first_late / at_risk) OVER (PARTITION BY LoanType ORDER BY age) AS on_time_share
FROM counts
