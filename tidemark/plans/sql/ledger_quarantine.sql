-- uses: ledger_candidates
SELECT source_file_name AS source_file, source_row_number AS source_row, reason
FROM ledger_candidates WHERE reason IS NOT NULL
