-- Stored loan history after merging load 2024-06-01 (type 2, key LoanID and BorrowerID), ordered by BorrowerID.
WITH cust AS (
  SELECT DISTINCT CustomerID, array_to_string(list_transform(string_split(lower(CustomerName), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS CustomerName,
         CustomerLocation.City AS City, CustomerLocation.State AS State, CustomerLocation.Country AS Country
  FROM borrower_snapshots WHERE load_date = DATE '2024-06-01'),
loans AS (
  SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus,
         LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
  FROM loan_snapshots WHERE load_date = DATE '2024-06-01'),
pay AS (
  SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
  FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'),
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
snap AS (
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
),
cnt AS (SELECT LoanID, BorrowerID, count(*) AS n FROM snap GROUP BY LoanID, BorrowerID),
acc AS (SELECT s.* FROM snap s JOIN cnt c ON c.LoanID = s.LoanID AND c.BorrowerID = s.BorrowerID WHERE c.n = 1),
rej AS (SELECT LoanID, BorrowerID FROM cnt WHERE LoanID IS NULL OR BorrowerID IS NULL OR n > 1),
y AS (
  SELECT h.*,
    EXISTS (SELECT 1 FROM rej r WHERE r.LoanID IS NOT DISTINCT FROM h.LoanID AND r.BorrowerID IS NOT DISTINCT FROM h.BorrowerID) AS is_rej,
    EXISTS (SELECT 1 FROM acc a WHERE a.LoanID = h.LoanID AND a.BorrowerID = h.BorrowerID AND a.CustomerName IS NOT DISTINCT FROM h.CustomerName AND a.CustomerCity IS NOT DISTINCT FROM h.CustomerCity AND a.CustomerState IS NOT DISTINCT FROM h.CustomerState AND a.CustomerCountry IS NOT DISTINCT FROM h.CustomerCountry AND a.LoanAccountNumber IS NOT DISTINCT FROM h.LoanAccountNumber AND a.LoanAmount IS NOT DISTINCT FROM h.LoanAmount AND a.InterestRate IS NOT DISTINCT FROM h.InterestRate AND a.LoanTerm IS NOT DISTINCT FROM h.LoanTerm AND a.LoanType IS NOT DISTINCT FROM h.LoanType AND a.LoanStatus IS NOT DISTINCT FROM h.LoanStatus AND a.OriginationDate IS NOT DISTINCT FROM h.OriginationDate AND a.EMIAmount IS NOT DISTINCT FROM h.EMIAmount AND a.PrincipalBalPymntLeft IS NOT DISTINCT FROM h.PrincipalBalPymntLeft AND a.TotalPenaltyPaid IS NOT DISTINCT FROM h.TotalPenaltyPaid AND a.LateEMIPaymntDaysCnt IS NOT DISTINCT FROM h.LateEMIPaymntDaysCnt AND a.PartitialPymntDaysCnt IS NOT DISTINCT FROM h.PartitialPymntDaysCnt) AS same
  FROM loan_history h WHERE h.ActiveInd = 'Y'),
kept_keys AS (SELECT DISTINCT LoanID, BorrowerID FROM y WHERE same),
result AS (
  SELECT BorrowerID, CustomerName, CustomerCity, CustomerState, CustomerCountry, LoanID, LoanAccountNumber, LoanAmount, InterestRate, LoanTerm, LoanType, LoanStatus, OriginationDate, EMIAmount, PrincipalBalPymntLeft, TotalPenaltyPaid, LateEMIPaymntDaysCnt, PartitialPymntDaysCnt, ActiveInd, EndDate FROM loan_history WHERE ActiveInd IS DISTINCT FROM 'Y'
  UNION ALL
  SELECT BorrowerID, CustomerName, CustomerCity, CustomerState, CustomerCountry, LoanID, LoanAccountNumber, LoanAmount, InterestRate, LoanTerm, LoanType, LoanStatus, OriginationDate, EMIAmount, PrincipalBalPymntLeft, TotalPenaltyPaid, LateEMIPaymntDaysCnt, PartitialPymntDaysCnt,
         CASE WHEN is_rej OR same THEN 'Y' ELSE 'N' END AS ActiveInd,
         CASE WHEN is_rej OR same THEN EndDate ELSE TIMESTAMPTZ '2024-06-01 00:00:00+00' END AS EndDate
  FROM y
  UNION ALL
  SELECT BorrowerID, CustomerName, CustomerCity, CustomerState, CustomerCountry, LoanID, LoanAccountNumber, LoanAmount, InterestRate, LoanTerm, LoanType, LoanStatus, OriginationDate, EMIAmount, PrincipalBalPymntLeft, TotalPenaltyPaid, LateEMIPaymntDaysCnt, PartitialPymntDaysCnt, 'Y' AS ActiveInd,
         CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND LoanTerm IS NOT NULL
              THEN (CAST(try_strptime(OriginationDate, '%Y-%m-%d') AS DATE) + to_years(CAST(LoanTerm AS INTEGER)))::TIMESTAMPTZ END AS EndDate
  FROM acc a WHERE NOT EXISTS (SELECT 1 FROM kept_keys k WHERE k.LoanID = a.LoanID AND k.BorrowerID = a.BorrowerID)
)
SELECT * FROM result ORDER BY BorrowerID NULLS FIRST
