-- uses: tract_income_clean
SELECT * FROM tract_income_clean
