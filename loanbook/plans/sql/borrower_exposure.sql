-- Per borrower of the latest load: loans, active loans, amount lent, principal left, penalty.
WITH cust AS (
  SELECT DISTINCT CustomerID, array_to_string(list_transform(string_split(lower(CustomerName), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS CustomerName,
         CustomerLocation.City AS City, CustomerLocation.State AS State, CustomerLocation.Country AS Country
  FROM borrower_snapshots WHERE load_date = DATE '2024-06-04'),
loans AS (
  SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus,
         LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
  FROM loan_snapshots WHERE load_date = DATE '2024-06-04'),
pay AS (
  SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
  FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00'),
pays AS (SELECT *, CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d FROM pay),
paid AS (SELECT LoanID, sum(CAST(PrincipalPayment AS DECIMAL(18,2))) AS paid FROM pays GROUP BY LoanID),
recs AS (SELECT DISTINCT * FROM loans),
late AS (
  SELECT r.LoanID, r.MonthlyPaymentDay, r.EMIAmount, r.LoanAmount, r.BorrowerID, r.LoanAccountNumber, r.InterestRate,
         r.LoanTerm, r.LoanType, r.LoanStatus, r.OriginationDate,
         sum(day(p.d) - r.MonthlyPaymentDay) AS late_days
  FROM recs r JOIN pays p ON p.LoanID = r.LoanID
  WHERE day(p.d) - r.MonthlyPaymentDay > 0
  GROUP BY ALL),
daytot AS (SELECT LoanID, d, sum(CAST(PaymentAmount AS DECIMAL(18,2))) AS t FROM pays WHERE d IS NOT NULL GROUP BY LoanID, d),
part AS (
  SELECT r.LoanID, r.EMIAmount, count(*) AS n
  FROM (SELECT DISTINCT LoanID, EMIAmount FROM recs) r JOIN daytot x ON x.LoanID = r.LoanID
  WHERE x.t > 0 AND x.t < CAST(r.EMIAmount AS DECIMAL(18,2))
  GROUP BY ALL),
detail AS (
SELECT l.BorrowerID, c.CustomerName, c.City AS CustomerCity, c.State AS CustomerState, c.Country AS CustomerCountry,
       l.LoanID, l.LoanAccountNumber, l.LoanAmount, l.InterestRate, l.LoanTerm, l.LoanType, l.LoanStatus,
       l.OriginationDate, l.EMIAmount,
       CAST(l.LoanAmount - pd.paid AS DOUBLE) AS PrincipalBalPymntLeft,
       CAST(CAST(l.EMIAmount AS DECIMAL(18,2)) * 0.025 * lt.late_days AS DOUBLE) AS TotalPenaltyPaid,
       CAST(lt.late_days AS BIGINT) AS LateEMIPaymntDaysCnt,
       CAST(pt.n AS BIGINT) AS PartitialPymntDaysCnt
FROM loans l
JOIN cust c ON c.CustomerID = l.BorrowerID
LEFT JOIN paid pd ON pd.LoanID = l.LoanID
LEFT JOIN late lt ON lt.LoanID = l.LoanID AND lt.MonthlyPaymentDay IS NOT DISTINCT FROM l.MonthlyPaymentDay
     AND lt.EMIAmount IS NOT DISTINCT FROM l.EMIAmount AND lt.LoanAmount IS NOT DISTINCT FROM l.LoanAmount
     AND lt.BorrowerID IS NOT DISTINCT FROM l.BorrowerID AND lt.LoanAccountNumber IS NOT DISTINCT FROM l.LoanAccountNumber
     AND lt.InterestRate IS NOT DISTINCT FROM l.InterestRate AND lt.LoanTerm IS NOT DISTINCT FROM l.LoanTerm
     AND lt.LoanType IS NOT DISTINCT FROM l.LoanType AND lt.LoanStatus IS NOT DISTINCT FROM l.LoanStatus
     AND lt.OriginationDate IS NOT DISTINCT FROM l.OriginationDate
LEFT JOIN part pt ON pt.LoanID = l.LoanID AND pt.EMIAmount IS NOT DISTINCT FROM l.EMIAmount
)
SELECT BorrowerID, CAST(count(DISTINCT LoanID) AS BIGINT) AS loans, CAST(count(DISTINCT CASE WHEN LoanStatus = 'Active' THEN LoanID END) AS BIGINT) AS active_loans,
  CAST(sum(LoanAmount) AS BIGINT) AS total_amount, CAST(sum(CAST(PrincipalBalPymntLeft AS DECIMAL(30,6))) AS DOUBLE) AS principal_left,
  CAST(sum(CAST(TotalPenaltyPaid AS DECIMAL(30,6))) AS DOUBLE) AS penalty FROM detail GROUP BY BorrowerID
