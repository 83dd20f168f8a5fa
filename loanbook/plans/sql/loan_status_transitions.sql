-- Loans moving between statuses from one daily load to the next.
WITH one AS (SELECT load_date, LoanID, any_value(LoanStatus) AS s FROM (SELECT DISTINCT load_date, BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots) WHERE LoanID IS NOT NULL GROUP BY ALL HAVING count(*) = 1)
SELECT n.load_date, o.s AS from_status, n.s AS to_status, count(*) AS loans FROM one n JOIN one o ON o.LoanID = n.LoanID AND o.load_date = n.load_date - INTERVAL 1 DAY
WHERE n.load_date > DATE '2024-06-01' GROUP BY ALL
