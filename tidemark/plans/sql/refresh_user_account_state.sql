-- uses: account_state
SELECT * FROM account_state
