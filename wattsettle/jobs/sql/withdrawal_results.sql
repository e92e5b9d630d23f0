-- replaces: contracts by contracts_after_rerun
-- uses: slice_withdrawals
-- All columns but created_at, which is the time of the run.
SELECT * FROM slice_withdrawals
