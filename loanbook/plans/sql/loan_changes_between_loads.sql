-- Every loan key of each consecutive pair of loads as new, missing, changed or unchanged.
WITH cust0 AS (
  SELECT DISTINCT CustomerID, array_to_string(list_transform(string_split(lower(CustomerName), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS CustomerName,
         CustomerLocation.City AS City, CustomerLocation.State AS State, CustomerLocation.Country AS Country
  FROM borrower_snapshots WHERE load_date = DATE '2024-06-01'),
loans0 AS (
  SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus,
         LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
  FROM loan_snapshots WHERE load_date = DATE '2024-06-01'),
pay0 AS (
  SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
  FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'),
pays0 AS (SELECT *, CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d FROM pay0),
paid0 AS (SELECT LoanID, sum(CAST(PrincipalPayment AS DECIMAL(18,2))) AS paid0 FROM pays0 GROUP BY LoanID),
recs0 AS (SELECT DISTINCT * FROM loans0),
late0 AS (
  SELECT r.LoanID, r.MonthlyPaymentDay, r.EMIAmount, r.LoanAmount, r.BorrowerID, r.LoanAccountNumber, r.InterestRate,
         r.LoanTerm, r.LoanType, r.LoanStatus, r.OriginationDate,
         sum(day(p.d) - r.MonthlyPaymentDay) AS late_days
  FROM recs0 r JOIN pays0 p ON p.LoanID = r.LoanID
  WHERE day(p.d) - r.MonthlyPaymentDay > 0
  GROUP BY ALL),
daytot0 AS (SELECT LoanID, d, sum(CAST(PaymentAmount AS DECIMAL(18,2))) AS t FROM pays0 WHERE d IS NOT NULL GROUP BY LoanID, d),
part0 AS (
  SELECT r.LoanID, r.EMIAmount, count(*) AS n
  FROM (SELECT DISTINCT LoanID, EMIAmount FROM recs0) r JOIN daytot0 x ON x.LoanID = r.LoanID
  WHERE x.t > 0 AND x.t < CAST(r.EMIAmount AS DECIMAL(18,2))
  GROUP BY ALL),
detail0 AS (
SELECT l.BorrowerID, c.CustomerName, c.City AS CustomerCity, c.State AS CustomerState, c.Country AS CustomerCountry,
       l.LoanID, l.LoanAccountNumber, l.LoanAmount, l.InterestRate, l.LoanTerm, l.LoanType, l.LoanStatus,
       l.OriginationDate, l.EMIAmount,
       CAST(l.LoanAmount - pd.paid0 AS DOUBLE) AS PrincipalBalPymntLeft,
       CAST(CAST(l.EMIAmount AS DECIMAL(18,2)) * 0.025 * lt.late_days AS DOUBLE) AS TotalPenaltyPaid,
       CAST(lt.late_days AS BIGINT) AS LateEMIPaymntDaysCnt,
       CAST(pt.n AS BIGINT) AS PartitialPymntDaysCnt
FROM loans0 l
JOIN cust0 c ON c.CustomerID = l.BorrowerID
LEFT JOIN paid0 pd ON pd.LoanID = l.LoanID
LEFT JOIN late0 lt ON lt.LoanID = l.LoanID AND lt.MonthlyPaymentDay IS NOT DISTINCT FROM l.MonthlyPaymentDay
     AND lt.EMIAmount IS NOT DISTINCT FROM l.EMIAmount AND lt.LoanAmount IS NOT DISTINCT FROM l.LoanAmount
     AND lt.BorrowerID IS NOT DISTINCT FROM l.BorrowerID AND lt.LoanAccountNumber IS NOT DISTINCT FROM l.LoanAccountNumber
     AND lt.InterestRate IS NOT DISTINCT FROM l.InterestRate AND lt.LoanTerm IS NOT DISTINCT FROM l.LoanTerm
     AND lt.LoanType IS NOT DISTINCT FROM l.LoanType AND lt.LoanStatus IS NOT DISTINCT FROM l.LoanStatus
     AND lt.OriginationDate IS NOT DISTINCT FROM l.OriginationDate
LEFT JOIN part0 pt ON pt.LoanID = l.LoanID AND pt.EMIAmount IS NOT DISTINCT FROM l.EMIAmount
),
cust1 AS (
  SELECT DISTINCT CustomerID, array_to_string(list_transform(string_split(lower(CustomerName), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS CustomerName,
         CustomerLocation.City AS City, CustomerLocation.State AS State, CustomerLocation.Country AS Country
  FROM borrower_snapshots WHERE load_date = DATE '2024-06-02'),
loans1 AS (
  SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus,
         LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
  FROM loan_snapshots WHERE load_date = DATE '2024-06-02'),
pay1 AS (
  SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
  FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-02 00:00:00+00'),
pays1 AS (SELECT *, CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d FROM pay1),
paid1 AS (SELECT LoanID, sum(CAST(PrincipalPayment AS DECIMAL(18,2))) AS paid1 FROM pays1 GROUP BY LoanID),
recs1 AS (SELECT DISTINCT * FROM loans1),
late1 AS (
  SELECT r.LoanID, r.MonthlyPaymentDay, r.EMIAmount, r.LoanAmount, r.BorrowerID, r.LoanAccountNumber, r.InterestRate,
         r.LoanTerm, r.LoanType, r.LoanStatus, r.OriginationDate,
         sum(day(p.d) - r.MonthlyPaymentDay) AS late_days
  FROM recs1 r JOIN pays1 p ON p.LoanID = r.LoanID
  WHERE day(p.d) - r.MonthlyPaymentDay > 0
  GROUP BY ALL),
daytot1 AS (SELECT LoanID, d, sum(CAST(PaymentAmount AS DECIMAL(18,2))) AS t FROM pays1 WHERE d IS NOT NULL GROUP BY LoanID, d),
part1 AS (
  SELECT r.LoanID, r.EMIAmount, count(*) AS n
  FROM (SELECT DISTINCT LoanID, EMIAmount FROM recs1) r JOIN daytot1 x ON x.LoanID = r.LoanID
  WHERE x.t > 0 AND x.t < CAST(r.EMIAmount AS DECIMAL(18,2))
  GROUP BY ALL),
detail1 AS (
SELECT l.BorrowerID, c.CustomerName, c.City AS CustomerCity, c.State AS CustomerState, c.Country AS CustomerCountry,
       l.LoanID, l.LoanAccountNumber, l.LoanAmount, l.InterestRate, l.LoanTerm, l.LoanType, l.LoanStatus,
       l.OriginationDate, l.EMIAmount,
       CAST(l.LoanAmount - pd.paid1 AS DOUBLE) AS PrincipalBalPymntLeft,
       CAST(CAST(l.EMIAmount AS DECIMAL(18,2)) * 0.025 * lt.late_days AS DOUBLE) AS TotalPenaltyPaid,
       CAST(lt.late_days AS BIGINT) AS LateEMIPaymntDaysCnt,
       CAST(pt.n AS BIGINT) AS PartitialPymntDaysCnt
FROM loans1 l
JOIN cust1 c ON c.CustomerID = l.BorrowerID
LEFT JOIN paid1 pd ON pd.LoanID = l.LoanID
LEFT JOIN late1 lt ON lt.LoanID = l.LoanID AND lt.MonthlyPaymentDay IS NOT DISTINCT FROM l.MonthlyPaymentDay
     AND lt.EMIAmount IS NOT DISTINCT FROM l.EMIAmount AND lt.LoanAmount IS NOT DISTINCT FROM l.LoanAmount
     AND lt.BorrowerID IS NOT DISTINCT FROM l.BorrowerID AND lt.LoanAccountNumber IS NOT DISTINCT FROM l.LoanAccountNumber
     AND lt.InterestRate IS NOT DISTINCT FROM l.InterestRate AND lt.LoanTerm IS NOT DISTINCT FROM l.LoanTerm
     AND lt.LoanType IS NOT DISTINCT FROM l.LoanType AND lt.LoanStatus IS NOT DISTINCT FROM l.LoanStatus
     AND lt.OriginationDate IS NOT DISTINCT FROM l.OriginationDate
LEFT JOIN part1 pt ON pt.LoanID = l.LoanID AND pt.EMIAmount IS NOT DISTINCT FROM l.EMIAmount
),
cust2 AS (
  SELECT DISTINCT CustomerID, array_to_string(list_transform(string_split(lower(CustomerName), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS CustomerName,
         CustomerLocation.City AS City, CustomerLocation.State AS State, CustomerLocation.Country AS Country
  FROM borrower_snapshots WHERE load_date = DATE '2024-06-03'),
loans2 AS (
  SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus,
         LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
  FROM loan_snapshots WHERE load_date = DATE '2024-06-03'),
pay2 AS (
  SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
  FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-03 00:00:00+00'),
pays2 AS (SELECT *, CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d FROM pay2),
paid2 AS (SELECT LoanID, sum(CAST(PrincipalPayment AS DECIMAL(18,2))) AS paid2 FROM pays2 GROUP BY LoanID),
recs2 AS (SELECT DISTINCT * FROM loans2),
late2 AS (
  SELECT r.LoanID, r.MonthlyPaymentDay, r.EMIAmount, r.LoanAmount, r.BorrowerID, r.LoanAccountNumber, r.InterestRate,
         r.LoanTerm, r.LoanType, r.LoanStatus, r.OriginationDate,
         sum(day(p.d) - r.MonthlyPaymentDay) AS late_days
  FROM recs2 r JOIN pays2 p ON p.LoanID = r.LoanID
  WHERE day(p.d) - r.MonthlyPaymentDay > 0
  GROUP BY ALL),
daytot2 AS (SELECT LoanID, d, sum(CAST(PaymentAmount AS DECIMAL(18,2))) AS t FROM pays2 WHERE d IS NOT NULL GROUP BY LoanID, d),
part2 AS (
  SELECT r.LoanID, r.EMIAmount, count(*) AS n
  FROM (SELECT DISTINCT LoanID, EMIAmount FROM recs2) r JOIN daytot2 x ON x.LoanID = r.LoanID
  WHERE x.t > 0 AND x.t < CAST(r.EMIAmount AS DECIMAL(18,2))
  GROUP BY ALL),
detail2 AS (
SELECT l.BorrowerID, c.CustomerName, c.City AS CustomerCity, c.State AS CustomerState, c.Country AS CustomerCountry,
       l.LoanID, l.LoanAccountNumber, l.LoanAmount, l.InterestRate, l.LoanTerm, l.LoanType, l.LoanStatus,
       l.OriginationDate, l.EMIAmount,
       CAST(l.LoanAmount - pd.paid2 AS DOUBLE) AS PrincipalBalPymntLeft,
       CAST(CAST(l.EMIAmount AS DECIMAL(18,2)) * 0.025 * lt.late_days AS DOUBLE) AS TotalPenaltyPaid,
       CAST(lt.late_days AS BIGINT) AS LateEMIPaymntDaysCnt,
       CAST(pt.n AS BIGINT) AS PartitialPymntDaysCnt
FROM loans2 l
JOIN cust2 c ON c.CustomerID = l.BorrowerID
LEFT JOIN paid2 pd ON pd.LoanID = l.LoanID
LEFT JOIN late2 lt ON lt.LoanID = l.LoanID AND lt.MonthlyPaymentDay IS NOT DISTINCT FROM l.MonthlyPaymentDay
     AND lt.EMIAmount IS NOT DISTINCT FROM l.EMIAmount AND lt.LoanAmount IS NOT DISTINCT FROM l.LoanAmount
     AND lt.BorrowerID IS NOT DISTINCT FROM l.BorrowerID AND lt.LoanAccountNumber IS NOT DISTINCT FROM l.LoanAccountNumber
     AND lt.InterestRate IS NOT DISTINCT FROM l.InterestRate AND lt.LoanTerm IS NOT DISTINCT FROM l.LoanTerm
     AND lt.LoanType IS NOT DISTINCT FROM l.LoanType AND lt.LoanStatus IS NOT DISTINCT FROM l.LoanStatus
     AND lt.OriginationDate IS NOT DISTINCT FROM l.OriginationDate
LEFT JOIN part2 pt ON pt.LoanID = l.LoanID AND pt.EMIAmount IS NOT DISTINCT FROM l.EMIAmount
),
cust3 AS (
  SELECT DISTINCT CustomerID, array_to_string(list_transform(string_split(lower(CustomerName), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS CustomerName,
         CustomerLocation.City AS City, CustomerLocation.State AS State, CustomerLocation.Country AS Country
  FROM borrower_snapshots WHERE load_date = DATE '2024-06-04'),
loans3 AS (
  SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus,
         LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate
  FROM loan_snapshots WHERE load_date = DATE '2024-06-04'),
pay3 AS (
  SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
  FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00'),
pays3 AS (SELECT *, CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d FROM pay3),
paid3 AS (SELECT LoanID, sum(CAST(PrincipalPayment AS DECIMAL(18,2))) AS paid3 FROM pays3 GROUP BY LoanID),
recs3 AS (SELECT DISTINCT * FROM loans3),
late3 AS (
  SELECT r.LoanID, r.MonthlyPaymentDay, r.EMIAmount, r.LoanAmount, r.BorrowerID, r.LoanAccountNumber, r.InterestRate,
         r.LoanTerm, r.LoanType, r.LoanStatus, r.OriginationDate,
         sum(day(p.d) - r.MonthlyPaymentDay) AS late_days
  FROM recs3 r JOIN pays3 p ON p.LoanID = r.LoanID
  WHERE day(p.d) - r.MonthlyPaymentDay > 0
  GROUP BY ALL),
daytot3 AS (SELECT LoanID, d, sum(CAST(PaymentAmount AS DECIMAL(18,2))) AS t FROM pays3 WHERE d IS NOT NULL GROUP BY LoanID, d),
part3 AS (
  SELECT r.LoanID, r.EMIAmount, count(*) AS n
  FROM (SELECT DISTINCT LoanID, EMIAmount FROM recs3) r JOIN daytot3 x ON x.LoanID = r.LoanID
  WHERE x.t > 0 AND x.t < CAST(r.EMIAmount AS DECIMAL(18,2))
  GROUP BY ALL),
detail3 AS (
SELECT l.BorrowerID, c.CustomerName, c.City AS CustomerCity, c.State AS CustomerState, c.Country AS CustomerCountry,
       l.LoanID, l.LoanAccountNumber, l.LoanAmount, l.InterestRate, l.LoanTerm, l.LoanType, l.LoanStatus,
       l.OriginationDate, l.EMIAmount,
       CAST(l.LoanAmount - pd.paid3 AS DOUBLE) AS PrincipalBalPymntLeft,
       CAST(CAST(l.EMIAmount AS DECIMAL(18,2)) * 0.025 * lt.late_days AS DOUBLE) AS TotalPenaltyPaid,
       CAST(lt.late_days AS BIGINT) AS LateEMIPaymntDaysCnt,
       CAST(pt.n AS BIGINT) AS PartitialPymntDaysCnt
FROM loans3 l
JOIN cust3 c ON c.CustomerID = l.BorrowerID
LEFT JOIN paid3 pd ON pd.LoanID = l.LoanID
LEFT JOIN late3 lt ON lt.LoanID = l.LoanID AND lt.MonthlyPaymentDay IS NOT DISTINCT FROM l.MonthlyPaymentDay
     AND lt.EMIAmount IS NOT DISTINCT FROM l.EMIAmount AND lt.LoanAmount IS NOT DISTINCT FROM l.LoanAmount
     AND lt.BorrowerID IS NOT DISTINCT FROM l.BorrowerID AND lt.LoanAccountNumber IS NOT DISTINCT FROM l.LoanAccountNumber
     AND lt.InterestRate IS NOT DISTINCT FROM l.InterestRate AND lt.LoanTerm IS NOT DISTINCT FROM l.LoanTerm
     AND lt.LoanType IS NOT DISTINCT FROM l.LoanType AND lt.LoanStatus IS NOT DISTINCT FROM l.LoanStatus
     AND lt.OriginationDate IS NOT DISTINCT FROM l.OriginationDate
LEFT JOIN part3 pt ON pt.LoanID = l.LoanID AND pt.EMIAmount IS NOT DISTINCT FROM l.EMIAmount
),
stacked AS (SELECT DATE '2024-06-01' AS load_date, * FROM detail0 UNION ALL SELECT DATE '2024-06-02' AS load_date, * FROM detail1 UNION ALL SELECT DATE '2024-06-03' AS load_date, * FROM detail2 UNION ALL SELECT DATE '2024-06-04' AS load_date, * FROM detail3),
prev AS (SELECT CAST(load_date + INTERVAL 1 DAY AS DATE) AS d, * EXCLUDE (load_date) FROM stacked WHERE load_date < DATE '2024-06-04'),
cur AS (SELECT load_date AS d, * EXCLUDE (load_date) FROM stacked WHERE load_date > DATE '2024-06-01'),
pn AS (SELECT d, LoanID, BorrowerID, count(*) AS n FROM prev GROUP BY ALL),
cn AS (SELECT d, LoanID, BorrowerID, count(*) AS n FROM cur GROUP BY ALL),
keys AS (
  SELECT d, LoanID, BorrowerID FROM (SELECT d, LoanID, BorrowerID FROM pn UNION SELECT d, LoanID, BorrowerID FROM cn) k
  WHERE LoanID IS NOT NULL AND BorrowerID IS NOT NULL
    AND coalesce((SELECT n FROM pn WHERE pn.d = k.d AND pn.LoanID = k.LoanID AND pn.BorrowerID = k.BorrowerID), 0) <= 1
    AND coalesce((SELECT n FROM cn WHERE cn.d = k.d AND cn.LoanID = k.LoanID AND cn.BorrowerID = k.BorrowerID), 0) <= 1),
j AS (
  SELECT k.d, k.LoanID, k.BorrowerID, p.LoanID IS NOT NULL AS in_p, c.LoanID IS NOT NULL AS in_c, list_filter([CASE WHEN p.CustomerName IS DISTINCT FROM c.CustomerName THEN 'CustomerName' END, CASE WHEN p.CustomerCity IS DISTINCT FROM c.CustomerCity THEN 'CustomerCity' END, CASE WHEN p.CustomerState IS DISTINCT FROM c.CustomerState THEN 'CustomerState' END, CASE WHEN p.CustomerCountry IS DISTINCT FROM c.CustomerCountry THEN 'CustomerCountry' END, CASE WHEN p.LoanAccountNumber IS DISTINCT FROM c.LoanAccountNumber THEN 'LoanAccountNumber' END, CASE WHEN p.LoanAmount IS DISTINCT FROM c.LoanAmount THEN 'LoanAmount' END, CASE WHEN p.InterestRate IS DISTINCT FROM c.InterestRate THEN 'InterestRate' END, CASE WHEN p.LoanTerm IS DISTINCT FROM c.LoanTerm THEN 'LoanTerm' END, CASE WHEN p.LoanType IS DISTINCT FROM c.LoanType THEN 'LoanType' END, CASE WHEN p.LoanStatus IS DISTINCT FROM c.LoanStatus THEN 'LoanStatus' END, CASE WHEN p.OriginationDate IS DISTINCT FROM c.OriginationDate THEN 'OriginationDate' END, CASE WHEN p.EMIAmount IS DISTINCT FROM c.EMIAmount THEN 'EMIAmount' END, CASE WHEN p.PrincipalBalPymntLeft IS DISTINCT FROM c.PrincipalBalPymntLeft THEN 'PrincipalBalPymntLeft' END, CASE WHEN p.TotalPenaltyPaid IS DISTINCT FROM c.TotalPenaltyPaid THEN 'TotalPenaltyPaid' END, CASE WHEN p.LateEMIPaymntDaysCnt IS DISTINCT FROM c.LateEMIPaymntDaysCnt THEN 'LateEMIPaymntDaysCnt' END, CASE WHEN p.PartitialPymntDaysCnt IS DISTINCT FROM c.PartitialPymntDaysCnt THEN 'PartitialPymntDaysCnt' END], lambda x: x IS NOT NULL) AS diffs
  FROM keys k LEFT JOIN prev p ON p.d = k.d AND p.LoanID = k.LoanID AND p.BorrowerID = k.BorrowerID
  LEFT JOIN cur c ON c.d = k.d AND c.LoanID = k.LoanID AND c.BorrowerID = k.BorrowerID)
SELECT d AS load_date, LoanID, BorrowerID,
  CASE WHEN NOT in_p THEN 'new' WHEN NOT in_c THEN 'missing' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
  CASE WHEN in_p AND in_c AND len(diffs) > 0 THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j
