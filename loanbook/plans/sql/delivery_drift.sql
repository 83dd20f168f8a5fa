-- Per load, dataset and field: records, NULLs and how far the values' shares moved since the load before.
WITH c AS (SELECT DISTINCT load_date, CustomerID, CustomerName, CustomerLocation.City AS City, CustomerLocation.State AS State, CustomerLocation.Country AS Country FROM borrower_snapshots),
l AS (SELECT DISTINCT load_date, BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots),
cells AS (
  SELECT load_date, 'customers' AS dataset, unnest([{'f': 'CustomerID', 'v': CAST(CustomerID AS VARCHAR)}, {'f': 'CustomerName', 'v': CAST(CustomerName AS VARCHAR)}, {'f': 'City', 'v': CAST(City AS VARCHAR)}, {'f': 'State', 'v': CAST(State AS VARCHAR)}, {'f': 'Country', 'v': CAST(Country AS VARCHAR)}]) AS x FROM c
  UNION ALL SELECT load_date, 'loans', unnest([{'f': 'BorrowerID', 'v': CAST(BorrowerID AS VARCHAR)}, {'f': 'EMIAmount', 'v': CAST(EMIAmount AS VARCHAR)}, {'f': 'InterestRate', 'v': CAST(InterestRate AS VARCHAR)}, {'f': 'LoanAccountNumber', 'v': CAST(LoanAccountNumber AS VARCHAR)}, {'f': 'LoanAmount', 'v': CAST(LoanAmount AS VARCHAR)}, {'f': 'LoanID', 'v': CAST(LoanID AS VARCHAR)}, {'f': 'LoanStatus', 'v': CAST(LoanStatus AS VARCHAR)}, {'f': 'LoanTerm', 'v': CAST(LoanTerm AS VARCHAR)}, {'f': 'LoanType', 'v': CAST(LoanType AS VARCHAR)}, {'f': 'MonthlyPaymentDay', 'v': CAST(MonthlyPaymentDay AS VARCHAR)}, {'f': 'OriginationDate', 'v': CAST(OriginationDate AS VARCHAR)}]) FROM l),
n AS (SELECT load_date, dataset, x.f AS field, x.v AS v, count(*) AS n FROM cells GROUP BY ALL),
shares AS (SELECT *, sum(n) OVER (PARTITION BY load_date, dataset, field) AS total FROM n),
pairs AS (
  SELECT load_date, dataset, field, v, n, total, 0 AS old, 0 AS old_total FROM shares WHERE load_date > DATE '2024-06-01'
  UNION ALL SELECT load_date + 1, dataset, field, v, 0, 0, n, total FROM shares WHERE load_date < DATE '2024-06-04'),
moved AS (
  SELECT load_date, dataset, field, v, sum(n) AS n, sum(old) AS old, max(max(total)) OVER w AS total, max(max(old_total)) OVER w AS old_total
  FROM pairs GROUP BY load_date, dataset, field, v WINDOW w AS (PARTITION BY load_date, dataset, field))
SELECT load_date, dataset, field, CAST(max(total) AS BIGINT) AS records, CAST(max(old_total) AS BIGINT) AS previous_records, CAST(sum(CASE WHEN v IS NULL THEN n ELSE 0 END) AS BIGINT) AS nulls,
  sum(abs(n * old_total - old * total)) / nullif(2 * max(total) * max(old_total), 0) AS drift
FROM moved GROUP BY load_date, dataset, field
