-- Interest and principal collected per loan type and payment year.
WITH pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records), per_load AS (SELECT LoanID, load_date, min(LoanType) AS t FROM loan_snapshots WHERE LoanID IS NOT NULL GROUP BY ALL),
latest AS (SELECT LoanID, list(t ORDER BY load_date DESC)[1] AS t FROM per_load GROUP BY LoanID)
SELECT CASE WHEN l.LoanID IS NULL THEN 'unknown' ELSE l.t END AS LoanType, CAST(year(CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END) AS INTEGER) AS year, count(*) AS payments,
  CAST(sum(CAST(p.InterestPayment AS DECIMAL(18,2))) AS DOUBLE) AS interest, CAST(sum(CAST(p.PrincipalPayment AS DECIMAL(18,2))) AS DOUBLE) AS principal
FROM pay p LEFT JOIN latest l ON l.LoanID = p.LoanID WHERE CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END IS NOT NULL GROUP BY ALL
