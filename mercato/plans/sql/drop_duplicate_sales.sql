-- Raw sales lines with exact repeats removed.
SELECT DISTINCT * FROM pos_transactions
