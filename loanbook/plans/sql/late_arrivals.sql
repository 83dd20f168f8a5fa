-- Repayment rows landed more than 30 days after their payment date.
SELECT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber, source_file, landed_at,
  CAST(date_diff('day', CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS lag_days,
  CAST((CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END < DATE '2024-06-01' AND landed_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00')::INT
     + (CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END < DATE '2024-06-02' AND landed_at >= TIMESTAMPTZ '2024-06-02 00:00:00+00')::INT
     + (CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END < DATE '2024-06-03' AND landed_at >= TIMESTAMPTZ '2024-06-03 00:00:00+00')::INT
     + (CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END < DATE '2024-06-04' AND landed_at >= TIMESTAMPTZ '2024-06-04 00:00:00+00')::INT AS INTEGER) AS missed_loads
FROM repayment_records WHERE CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END IS NOT NULL AND landed_at > CAST(CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 30 DAY
