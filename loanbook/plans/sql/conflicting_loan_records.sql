-- LoanIDs delivered with two or more different records in one load.
WITH r AS (SELECT DISTINCT load_date, BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE LoanID IS NOT NULL)
SELECT load_date, LoanID, count(*) AS records, list_filter([CASE WHEN count(DISTINCT BorrowerID) + (CASE WHEN count(BorrowerID) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'BorrowerID' END, CASE WHEN count(DISTINCT EMIAmount) + (CASE WHEN count(EMIAmount) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'EMIAmount' END, CASE WHEN count(DISTINCT InterestRate) + (CASE WHEN count(InterestRate) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'InterestRate' END, CASE WHEN count(DISTINCT LoanAccountNumber) + (CASE WHEN count(LoanAccountNumber) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'LoanAccountNumber' END, CASE WHEN count(DISTINCT LoanAmount) + (CASE WHEN count(LoanAmount) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'LoanAmount' END, CASE WHEN count(DISTINCT LoanID) + (CASE WHEN count(LoanID) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'LoanID' END, CASE WHEN count(DISTINCT LoanStatus) + (CASE WHEN count(LoanStatus) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'LoanStatus' END, CASE WHEN count(DISTINCT LoanTerm) + (CASE WHEN count(LoanTerm) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'LoanTerm' END, CASE WHEN count(DISTINCT LoanType) + (CASE WHEN count(LoanType) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'LoanType' END, CASE WHEN count(DISTINCT MonthlyPaymentDay) + (CASE WHEN count(MonthlyPaymentDay) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'MonthlyPaymentDay' END, CASE WHEN count(DISTINCT OriginationDate) + (CASE WHEN count(OriginationDate) < count(*) THEN 1 ELSE 0 END) > 1 THEN 'OriginationDate' END], lambda x: x IS NOT NULL) AS differing_columns FROM r GROUP BY load_date, LoanID HAVING count(*) >= 2
