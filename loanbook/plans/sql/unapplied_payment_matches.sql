-- For each payment without a known loan, the one loan whose id differs in case or outer white space only, or whose instalment fits.
WITH loans AS (
  SELECT LoanID, any_value(EMIAmount) AS emi,
    any_value(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END) AS origin
  FROM (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
        FROM loan_snapshots WHERE load_date = DATE '2024-06-04' AND LoanID IS NOT NULL)
  GROUP BY LoanID HAVING count(*) = 1),
dated AS (
  SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber,
    CASE WHEN PaymentAmount > 0 AND regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d
  FROM repayment_records),
pay AS (SELECT row_number() OVER () AS row, * FROM dated p WHERE LoanID IS NULL OR NOT EXISTS (SELECT 1 FROM loan_snapshots l WHERE l.LoanID = p.LoanID)),
paid AS (SELECT DISTINCT LoanID, date_trunc('month', d) AS month FROM dated WHERE d IS NOT NULL AND LoanID IS NOT NULL),
fits AS (
  SELECT p.row, 'id' AS basis, l.LoanID AS loan FROM pay p JOIN loans l ON lower(regexp_replace(p.LoanID, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(l.LoanID, '^\s+|\s+$', '', 'g'))
  UNION ALL
  SELECT p.row, 'instalment', l.LoanID FROM pay p JOIN loans l ON CAST(l.emi AS DECIMAL(18,2)) = CAST(p.PaymentAmount AS DECIMAL(18,2)) AND l.origin < p.d
  WHERE NOT EXISTS (SELECT 1 FROM paid WHERE paid.LoanID = l.LoanID AND paid.month = date_trunc('month', p.d))),
best AS (SELECT row, min(basis) AS basis FROM fits GROUP BY row),
found AS (SELECT row, basis, count(*) AS n, min(loan) AS loan FROM fits JOIN best USING (row, basis) GROUP BY row, basis)
SELECT p.LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber, basis, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN loan END AS proposed_loan
FROM pay p LEFT JOIN found USING (row)
