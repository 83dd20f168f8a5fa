-- Loans of the latest load paired with their borrower's cleaned record.
WITH cust AS (SELECT DISTINCT CustomerID, array_to_string(list_transform(string_split(lower(CustomerName), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS CustomerName, CustomerLocation.City AS City,
  CustomerLocation.State AS State, CustomerLocation.Country AS Country FROM borrower_snapshots WHERE load_date = DATE '2024-06-04'), loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04')
SELECT l.BorrowerID, c.CustomerName, c.City AS CustomerCity, c.State AS CustomerState, c.Country AS CustomerCountry, l.LoanID,
  l.LoanAccountNumber, l.LoanAmount, l.InterestRate, l.LoanTerm, l.LoanType, l.LoanStatus, l.OriginationDate, l.EMIAmount
FROM loans l JOIN cust c ON c.CustomerID = l.BorrowerID
