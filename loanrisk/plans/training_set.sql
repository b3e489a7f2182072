-- Loans with a known borrower: code, seven candidate drivers and the default label.
SELECT l.loan_id, b.borrower_code, b.age, b.employment_status, b.annual_income, b.debt_to_income_ratio,
       b.credit_score_bureau, l.loan_amount, l.interest_rate_pct, l.is_defaulted
FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id
