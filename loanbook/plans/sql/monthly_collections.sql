-- Money collected per calendar month of payment date.
WITH pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records)
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END) AS DATE) AS month, count(*) AS payments, count(DISTINCT LoanID) AS loans,
  CAST(sum(CAST(PaymentAmount AS DECIMAL(18,2))) AS DOUBLE) AS amount, CAST(sum(CAST(PrincipalPayment AS DECIMAL(18,2))) AS DOUBLE) AS principal, CAST(sum(CAST(InterestPayment AS DECIMAL(18,2))) AS DOUBLE) AS interest
FROM pay WHERE CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END IS NOT NULL GROUP BY ALL
